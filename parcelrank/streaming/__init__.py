"""Streaming jobs over the violation feed (Structured Streaming, exactly-once sinks)."""
