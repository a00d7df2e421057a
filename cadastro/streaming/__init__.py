"""Structured Streaming jobs fed by consent files as they arrive."""
