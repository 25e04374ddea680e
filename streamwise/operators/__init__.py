"""Relational building blocks: ordered per-key scans, joins, and the retail
and market operators built from them."""
