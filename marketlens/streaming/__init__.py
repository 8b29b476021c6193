"""Structured Streaming jobs over order headers arriving as files."""
