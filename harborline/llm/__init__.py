"""Operators that prepare text and vectors for training language models.

Each operator selects the id and text (or vector) columns it is told to use and
ignores all others, so extra columns and clashing names in the input are safe.
"""
