"""DataFrame transformations used by the record linkage jobs."""
