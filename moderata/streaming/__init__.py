"""Structured Streaming jobs. Each takes a trigger (default: every 10 seconds) and a
checkpoint folder; ``{"availableNow": True}`` drains what has landed and stops."""
