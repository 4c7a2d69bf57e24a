"""Readers and parsers for the raw line tables."""
