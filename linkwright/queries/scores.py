"""Evaluation of the external matcher's logged scores against the ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, concat, explode, lit

from linkwright.defaults import MATCH_THRESHOLD
from linkwright.functions.ids import source_from_id
from linkwright.operators import calibration, evaluation, profiles, thresholds
from linkwright.operators.decisions import best_scores
from linkwright.operators.sampling import on_train_side, split_entities
from linkwright.plans.dataset import Dataset
from linkwright.plans.workspace import Workspace
from linkwright.sources.matchers import load_calibration, save_calibration


def pairwise_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall and two-class F0.5 at 91 thresholds, flagging the best one."""
    return thresholds.pairwise_sweep(Dataset(spark, data_dir).logged_scores())


def entity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each master record's F0.5 against its scored true pairs and against all its true pairs."""
    data = Dataset(spark, data_dir)
    scores = thresholds.entity_scores(
        data.logged_scores(), data.entities(), [MATCH_THRESHOLD], data.true_pairs()
    )
    return scores.select(
        "s1_id", "pred_n", "tp", "true_n", "full_true_n", "f05", "full_f05"
    )


def entity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both mean entity F0.5 scores at 16 thresholds; the gap is the bias from ignoring unscored true pairs."""
    data = Dataset(spark, data_dir)
    return thresholds.entity_sweep(
        data.logged_scores(), data.entities(), data.true_pairs()
    )


def entity_score_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for both mean entity F0.5 scores."""
    return evaluation.bootstrap_interval(
        entity_scores(spark, data_dir), ["f05", "full_f05"]
    )


def country_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's best threshold with the global threshold on that country's validation entities."""
    data = Dataset(spark, data_dir)
    return thresholds.country_thresholds(
        data.logged_scores(), split_entities(data.entities())
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC, average precision and log loss, overall and per source."""
    scopes = array_compact(
        array(lit("all"), concat(lit("source"), source_from_id("o_id")))
    )
    return evaluation.ranking_quality(
        Dataset(spark, data_dir).logged_scores().withColumn("scope", explode(scopes)),
        "scope",
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean score with the observed match rate in ten score bins."""
    return evaluation.calibration_bands(Dataset(spark, data_dir).logged_scores())


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a monotonic score calibration on the training set, then apply it to the validation set."""
    scored_pairs = Dataset(spark, data_dir).logged_scores()
    calibration_path = Workspace(spark).path("calibration")
    save_calibration(
        calibration.fit_calibration(scored_pairs.filter(on_train_side())),
        calibration_path,
    )
    return calibration.apply_calibration(
        scored_pairs.filter(~on_train_side()), load_calibration(spark, calibration_path)
    )


def match_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all false positives and false negatives (low-scoring or unscored), with both records' raw values."""
    data = Dataset(spark, data_dir)
    records = data.distinct("business_name", "business_address")
    return evaluation.match_errors(
        best_scores(data.table("score_log")), data.true_pairs(), records
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily score counts, approximate entity counts and approximate quantiles for drift monitoring."""
    return profiles.daily_score_quantiles(Dataset(spark, data_dir).table("score_log"))
