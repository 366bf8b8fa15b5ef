"""Structured Streaming jobs over arriving revision rows and dictionary lines."""
