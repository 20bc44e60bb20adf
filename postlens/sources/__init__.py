"""Readers of the stored tables and parsers of delivered CSV lines."""
