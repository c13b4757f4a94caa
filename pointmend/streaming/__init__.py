"""Structured Streaming versions of the census, the survivor map and per-point lineage counts."""
