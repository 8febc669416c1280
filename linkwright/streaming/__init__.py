"""Structured Streaming jobs that keep record linkage tables up to date as changes and scores arrive."""
