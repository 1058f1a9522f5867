"""Structured Streaming jobs that keep the warehouse current as rows arrive."""
