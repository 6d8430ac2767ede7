"""Structured Streaming jobs over arriving checklist records."""
