"""Structured Streaming jobs whose results are unaffected by duplicates, late data, batch sizes or restarts."""
