"""Structured Streaming jobs that keep per-order results current."""
