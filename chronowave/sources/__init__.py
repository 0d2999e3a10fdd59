"""Readers and writers for input tables, recording directories and stored results."""
