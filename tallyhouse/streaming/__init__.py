"""Structured Streaming jobs that load, convert and monitor incoming rows."""
