"""Structured Streaming jobs that keep a table current as feedback, calls and reviews arrive."""
