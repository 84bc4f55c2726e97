"""Readers and writers for input tables, raw documents, delimited files and stored tables."""
