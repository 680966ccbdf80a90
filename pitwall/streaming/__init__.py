"""Structured Streaming live timing with exactly-once sinks."""
