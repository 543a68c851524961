"""Structured Streaming jobs that keep cleaned trips and aggregates current."""
