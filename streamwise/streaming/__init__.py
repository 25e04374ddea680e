"""Structured Streaming versions of the stateful jobs, with checkpointed state."""
