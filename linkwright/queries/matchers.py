"""Matcher training, inference and explainability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkwright.defaults import (
    MASTER_SOURCE,
    MATCH_THRESHOLD,
    PAIR_KEYS,
    SOURCES,
    SPLITS,
)
from linkwright.operators import baselines, evaluation, tree_model
from linkwright.operators.blocking import index_noisy_records, top_candidates
from linkwright.operators.decisions import entity_id_lists
from linkwright.operators.features import pair_features
from linkwright.operators.normalize import masters_of
from linkwright.operators.sampling import (
    downsample_negatives,
    learning_pairs,
    on_train_side,
    worth_labelling,
)
from linkwright.operators.truth import label_candidates
from linkwright.plans import prediction, preparation, training
from linkwright.plans.dataset import Dataset
from linkwright.plans.end_to_end import LinkingRun
from linkwright.plans.evaluation import evaluate
from linkwright.plans.hybrid import HybridMatcher
from linkwright.plans.relinking import StoredLinks
from linkwright.plans.workspace import Workspace
from linkwright.session import union_by_name, run_concurrently
from linkwright.sources.matchers import load_threshold
from linkwright.sources.scratch import materialize
from linkwright.sources.stages import write_table
from linkwright.sources.tables import TRUTH_TABLE, source_table


def _labelled_training_pairs(data: Dataset, records: DataFrame) -> DataFrame:
    true_pairs = data.true_pairs()
    return label_candidates(
        worth_labelling(top_candidates(records), true_pairs), true_pairs
    )


def _training_features(data: Dataset) -> DataFrame:
    records = data.records()
    # Downsample first to skip feature computation for three quarters of the pairs.
    pairs = learning_pairs(_labelled_training_pairs(data, records))
    return pair_features(pairs, records, keep=("label",))


def train_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a boosted tree model and a pairwise threshold; return the scored validation pairs."""
    scored_pairs = training.train(
        Workspace(spark), _training_features(Dataset(spark, data_dir))
    )
    return scored_pairs.select(*PAIR_KEYS, "source", "label", "proba", "threshold")


def extend_saved_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add trees to the pretrained model and retune its threshold; return the saved nodes with their validation loss."""
    data = Dataset(spark, data_dir)
    workspace, labelled_features = run_concurrently(
        spark, data.workspace_with_matcher, lambda: _training_features(data)
    )
    return training.extend(workspace, labelled_features, data.entities())


def train_hybrid_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on both token and embedding candidates, with name embedding similarity as an additional feature."""
    data = Dataset(spark, data_dir)
    scored_pairs = HybridMatcher(Workspace(spark), data.encoder()).train(
        data.rows(), data.true_pairs()
    )
    return scored_pairs.selectExpr(
        *PAIR_KEYS,
        "source",
        "by_name_token + by_addr_token > 0 AS from_tokens",
        "label",
        "proba",
    )


def cross_validate_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores for all train pairs, with folds grouped by entity."""
    return training.cross_validate(
        Workspace(spark), Dataset(spark, data_dir).labelled_features()
    )


def train_linear_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable logistic regression baseline on the downsampled training pairs and return its weights."""
    data = Dataset(spark, data_dir)
    records = data.records()
    pairs = downsample_negatives(_labelled_training_pairs(data, records))
    return baselines.fit_linear_matcher(
        materialize(pair_features(pairs, records, keep=("label",)), "training-pairs")
    )


def unsupervised_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match weights for five simple agreement features from the unlabelled test pairs."""
    return baselines.fit_unsupervised_weights(Dataset(spark, data_dir).features("test"))


def tune_entity_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pretrained model's mean F0.5 over validation entities at 16 thresholds and save the best threshold."""
    data = Dataset(spark, data_dir)
    records, workspace = run_concurrently(
        spark, data.records, data.workspace_with_matcher
    )
    pairs = top_candidates(
        records, masters=masters_of(records).filter(~on_train_side("entity_id"))
    )
    validation_pairs = label_candidates(
        pair_features(pairs, records), data.true_pairs()
    )
    return training.tune(workspace, validation_pairs, data.entities())


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the match probability of every capped test pair with the pretrained model."""
    data = Dataset(spark, data_dir)
    model = data.model()
    return tree_model.score_pairs(data.features("test"), model).select(
        *PAIR_KEYS, "source", "proba"
    )


def predict_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the test records with the pretrained model; write and return each master's candidate and match lists."""
    data = Dataset(spark, data_dir)
    features, workspace = run_concurrently(
        spark, lambda: data.features("test"), data.workspace_with_matcher
    )
    return prediction.predict(
        features,
        data.entities("test"),
        *workspace.matcher.files(),
        workspace.path("output"),
    )


def link_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw files to result files: normalise, block, cap, compute features, train, tune and link."""
    workspace = Workspace(spark)
    tables = [
        TRUTH_TABLE,
        *(source_table(split, source) for split in SPLITS for source in SOURCES),
    ]
    pipeline = LinkingRun(
        workspace,
        Dataset(spark, data_dir).export_tsv(tables, workspace.path("input")),
        workspace.path("output"),
    )
    pipeline.run()
    return pipeline.results()


def predict_hybrid_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a hybrid matcher, link the test records, and return ID lists for test and validation entities."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    matcher = HybridMatcher(workspace, data.encoder())
    scored_pairs = matcher.train(data.rows(), data.true_pairs())
    threshold = load_threshold(spark, workspace.matcher.files().threshold_path)
    results_by_split = {
        "test": matcher.predict(data.rows("test"), workspace.path("output")),
        "validation": entity_id_lists(
            scored_pairs, data.entities().filter(~on_train_side()), threshold
        ),
    }
    results = union_by_name(
        df.select(lit(split).alias("side"), "*")
        for split, df in results_by_split.items()
    )
    return results.withColumn("threshold", lit(threshold))


def evaluate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pretrained model on the train split, then evaluate each stage's saved output."""
    data = Dataset(spark, data_dir)
    records, workspace = run_concurrently(
        spark, data.records, data.workspace_with_matcher
    )
    index = index_noisy_records(records)

    def cap_and_classify_pairs() -> DataFrame:
        capped_pairs = preparation.cap(workspace, "train", records=records, index=index)
        return prediction.decide(
            workspace, "train", pair_features(capped_pairs, records)
        )

    ground_truth, *_ = run_concurrently(
        spark,
        lambda: data.export_truth(workspace.path("input")),
        lambda: write_table(
            masters_of(records), workspace.normalized_path("train", MASTER_SOURCE)
        ),
        lambda: preparation.block(workspace, "train", records=records, index=index),
        cap_and_classify_pairs,
    )
    return evaluate(workspace, ground_truth)


def relink_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the train sources, apply the record feed to the stored run, and return the added and removed matches."""
    data = Dataset(spark, data_dir)
    workspace = data.workspace_with_matcher()
    link_store = StoredLinks(workspace, workspace.path("output"))
    link_store.start(data.rows())
    return link_store.update(data.table("record_feed"))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how ablating each feature changes the pretrained model's loss and decisions on the train pairs."""
    data = Dataset(spark, data_dir)
    return tree_model.feature_ablation(data.labelled_features(), data.model())


def explain_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact Shapley value, in log-odds, for every predicted test match."""
    data = Dataset(spark, data_dir)
    model = data.model()
    matches = tree_model.score_pairs(data.features("test"), model).filter(
        col("proba") >= MATCH_THRESHOLD
    )
    return tree_model.explain_scores(matches, model)


def compare_matchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master records on which the pretrained model and the external matcher disagree, with both scores."""
    data = Dataset(spark, data_dir)
    model_matches = tree_model.score_pairs(data.features(), data.model()).filter(
        col("proba") >= MATCH_THRESHOLD
    )
    return evaluation.compare_matchers(
        data.logged_matches(), model_matches, data.true_pairs(), data.entities()
    )
