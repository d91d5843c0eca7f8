"""Structured Streaming versions of the cleaning, summary and catalog jobs."""
