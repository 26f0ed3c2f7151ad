"""Readers and writers for the input tables, exchange files and stored results."""
