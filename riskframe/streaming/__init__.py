"""Structured Streaming support that reuses the same plans as batch loads."""
