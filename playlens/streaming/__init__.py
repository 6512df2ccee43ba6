"""Structured Streaming jobs over the event log as it arrives."""
