"""Column expressions for text normalisation, string similarity, deterministic sampling and evaluation metrics."""
