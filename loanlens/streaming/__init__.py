"""Structured Streaming jobs over arriving payment and application files."""
