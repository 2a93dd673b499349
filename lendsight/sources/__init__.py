"""Readers and writers: input tables, delivered files and stored results."""
