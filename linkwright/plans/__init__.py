"""Batch jobs that chain operators, store their results and log run summaries."""
