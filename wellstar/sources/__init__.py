"""Readers and parsers for source files in the landing zone."""
