"""Readers and writers for input tables, TSV files, stage outputs and saved matchers."""
