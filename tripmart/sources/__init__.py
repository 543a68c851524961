"""Readers and loaders for trips, stands and parish boundaries."""
