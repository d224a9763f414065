"""Structured Streaming jobs over arriving ratings, replies and catalog changes."""
