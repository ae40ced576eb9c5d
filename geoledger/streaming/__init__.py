"""Structured Streaming jobs over the body log and the access-event log."""
