"""Reading landed topic tables and streams, and writing results."""
