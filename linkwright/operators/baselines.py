"""Interpretable baseline matchers: logistic regression and an unsupervised Fellegi-Sunter model."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkwright.operators.features import FEATURES
from linkwright.session import create_local_df

L2_PENALTY = 0.0005

# Binary agreement signals for the unsupervised model.
SIGNALS = {
    "name": "name_tok_jaccard >= 0.5D",
    "address": "addr_tok_jaccard >= 0.5D",
    "postal": "pin_match = 1",
    "legal": "legal_marker_match = 1",
    "length": "name_len_diff <= 2",
}

# Expectation-maximisation (EM) initial values, iteration count, and the bound that clips probabilities near 0 or 1.
START_MATCH_SHARE = 0.1
START_M = 0.9
START_U = 0.1
EM_ITERATIONS = 50
MIN_PROBABILITY = 0.000001


def fit_linear_matcher(
    labelled: DataFrame, l2_penalty: float = L2_PENALTY
) -> DataFrame:
    """Fit a logistic regression and return its coefficients as ``term, weight`` rows.

    Minimises mean log loss plus ``l2_penalty`` times the sum of squared weights. Null features are imputed
    as 0 and features are not standardised. The result is empty unless both classes are present.
    """
    weights = []
    if labelled.select("label").distinct().count() == 2:
        feature_array = expr(
            f"array({', '.join(f'double(nvl({name}, 0))' for name in FEATURES)})"
        )
        regression = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, maxIter=500, tol=1e-8
        )
        model = regression.fit(
            labelled.select("label", array_to_vector(feature_array).alias("features"))
        )
        weights = [
            ("intercept", model.intercept),
            *zip(FEATURES, model.coefficients.toArray().tolist()),
        ]
    return create_local_df(labelled.sparkSession, weights, "term string, weight double")


def _fit_fellegi_sunter(patterns: pd.DataFrame) -> pd.DataFrame:
    agrees = patterns[list(SIGNALS)].to_numpy(bool)
    counts = patterns["count"].to_numpy(float)
    prior = START_MATCH_SHARE
    m = np.full(len(SIGNALS), START_M)
    u = np.full(len(SIGNALS), START_U)
    for _ in range(EM_ITERATIONS):
        p_match = prior * np.where(agrees, m, 1 - m).prod(axis=1)
        p_nonmatch = (1 - prior) * np.where(agrees, u, 1 - u).prod(axis=1)
        matches, nonmatches = (
            counts * p / (p_match + p_nonmatch) for p in (p_match, p_nonmatch)
        )
        params = (
            matches.sum() / counts.sum(),
            matches @ agrees / matches.sum(),
            nonmatches @ agrees / nonmatches.sum(),
        )
        prior, m, u = (
            np.clip(param, MIN_PROBABILITY, 1 - MIN_PROBABILITY) for param in params
        )
    return pd.DataFrame(
        {
            "source": patterns["source"][0],
            "signal": list(SIGNALS),
            "m": m,
            "u": u,
            "match_share": prior,
        }
    )


def fit_unsupervised_weights(features: DataFrame) -> DataFrame:
    """Estimate Fellegi-Sunter probabilities per source and signal, for matches (``m``) and non-matches (``u``).

    Pairs with the same agreement pattern are interchangeable, so one aggregation reduces the input to at
    most 32 counts per source and EM runs on those counts.
    """
    signals = [
        expr(f"({predicate}) IS TRUE AS {signal}")
        for signal, predicate in SIGNALS.items()
    ]
    return (
        features.groupBy("source", *signals)
        .count()
        .groupBy("source")
        .applyInPandas(
            _fit_fellegi_sunter,
            "source int, signal string, m double, u double, match_share double",
        )
    )
