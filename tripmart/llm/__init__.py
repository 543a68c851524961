"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface and, below it, the
query that applies the operator to a whole input table.
"""
