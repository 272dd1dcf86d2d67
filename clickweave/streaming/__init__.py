"""Structured Streaming jobs over incoming shard files and the live feed."""
