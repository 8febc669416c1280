"""Evaluation metrics as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit, log, try_divide, when

# F0.5 weights precision above recall: a false positive costs more than a false negative.
BETA = 0.5

# Clip probabilities so that log loss stays finite for confident but incorrect predictions.
MIN_PROBABILITY = 1e-15


def f_score(
    true_positives: Column, predicted: Column, actual: Column, beta: float = BETA
) -> Column:
    """Compute F-beta from counts; null when there are no predicted or actual positives."""
    beta_squared = beta * beta
    return try_divide(
        (1.0 + beta_squared) * true_positives, beta_squared * actual + predicted
    )


def entity_f_score(true_positives: str, predicted: str, actual: str) -> Column:
    """Compute F0.5 for one master record; 1.0 when it has no predicted or actual matches."""
    return coalesce(f_score(col(true_positives), col(predicted), col(actual)), lit(1.0))


def negative_log_likelihood(probability: Column) -> Column:
    """Compute log loss from the predicted probability of the observed outcome."""
    return 0.0 - log(greatest(probability, lit(MIN_PROBABILITY)))


def log_loss(proba: str, label: str) -> Column:
    return negative_log_likelihood(
        when(col(label) == 1, col(proba)).otherwise(1.0 - col(proba))
    )
