"""Structured Streaming building blocks: run control, windows and keyed state."""
