"""Reusable DataFrame operators: spatial index, surrogate keys, graph and clustering steps."""
