"""Structured Streaming jobs over arriving header files."""
