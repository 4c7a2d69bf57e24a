"""Structured Streaming versions of the cleaning, quarantine and counting jobs."""
