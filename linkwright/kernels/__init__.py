"""Vectorised NumPy steps that run inside tasks, each on one bounded batch, shard or tile."""
