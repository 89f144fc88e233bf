"""Structured Streaming jobs whose results don't depend on batch boundaries, order or restarts."""
