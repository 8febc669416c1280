"""Link noisy business records to a master list on Spark."""

from __future__ import annotations

import argparse
import dataclasses
import logging
from collections.abc import Callable, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from linkwright.defaults import (
    MASTER_SOURCE,
    MATCH_THRESHOLD,
    NOISY_SOURCES,
    SOURCES,
    SPLITS,
)
from linkwright.operators.blocking import Blocking
from linkwright.operators.boosting import Boosting
from linkwright.operators.calibration import apply_calibration, fit_calibration
from linkwright.operators.embeddings import NameEncoder
from linkwright.operators.neighbours import NeighbourSearch
from linkwright.plans import (
    embedding,
    evaluation,
    maintenance,
    prediction,
    preparation,
    publishing,
    training,
)
from linkwright.plans.dataset import Dataset
from linkwright.plans.end_to_end import STAGES, LinkingRun
from linkwright.plans.hybrid import HybridMatcher
from linkwright.plans.redelivery import UnitLinker
from linkwright.plans.relinking import StoredLinks
from linkwright.plans.reporting import log_row_count, log
from linkwright.plans.stored_neighbour_index import NeighbourIndex
from linkwright.plans.stored_token_index import TokenIndex
from linkwright.plans.workspace import Workspace
from linkwright.queries.catalogue import all_queries
from linkwright.session import build_session
from linkwright.sources.matchers import MatcherStore, load_calibration, save_calibration
from linkwright.sources.releases import ReleaseStore
from linkwright.sources.stages import write_table
from linkwright.sources.tables import RECORD_COLUMNS, SCHEMAS
from linkwright.sources.tsv import Dialect
from linkwright.streaming import matching, records

Options = argparse.Namespace

_PATH_OPTIONS = {
    "input": "folder with train/ and test/ tab-separated files",
    "data": "folder of Parquet input tables",
    "work": "folder for stage outputs, the saved matcher and progress",
    "output": "folder for the results",
    "inbox": "folder or pattern in which Parquet files of the feed arrive",
    "truth": "tab-separated ground truth, a file or a folder of them",
    "grams": "Parquet table of trigram weights",
    "changes": "Parquet table of upserts and deletes",
    "scores": "Parquet table of pairs with their proba",
    "index": "folder of the stored index",
    "masters": "Parquet table of master records",
    "folder": "folder of published results or of a saved matcher",
    "map": "folder of the saved calibration map",
}
_FLAG_OPTIONS = {
    "single_line": "promise that no field holds a line break, which spares large files a scan",
    "no_quoting": "read quotes as ordinary characters; in 'link', only those of the ground truth",
}
_STREAM_JOBS = (
    "normalize",
    "current-records",
    "token-frequencies",
    "feed-quality",
    "candidates",
    "links",
    "match-lists",
)


def _key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_settings(settings_cls: type, options: Options):
    return settings_cls(
        **{
            field.name: getattr(options, field.name)
            for field in dataclasses.fields(settings_cls)
        }
    )


def _table(spark: SparkSession, name: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _read_raw_records(spark: SparkSession, options: Options) -> DataFrame:
    return (
        Workspace(spark, options.work)
        .rows(options.split)
        .select("source", *RECORD_COLUMNS)
    )


def _link(spark: SparkSession, options: Options) -> None:
    """Run the pipeline from raw files to result files: all incomplete or stale stages, or a single stage."""
    settings = (
        *(_build_settings(cls, options) for cls in (Blocking, Boosting, Dialect)),
        options.max_parts,
    )
    LinkingRun(
        Workspace(spark, options.work), options.input, options.output, *settings
    ).run(options.stage)


def _link_units(spark: SparkSession, options: Options) -> None:
    """Link raw files with the saved matcher, recomputing only the sources and countries that have changed."""
    settings = (
        _build_settings(Blocking, options),
        _build_settings(Dialect, options),
        options.max_parts,
    )
    linker = UnitLinker(
        Workspace(spark, options.work, options.matcher), options.split, *settings
    )
    linker.run(options.input, options.output)


def _normalize(spark: SparkSession, options: Options) -> None:
    """Normalise the names and addresses in raw source files."""
    for split, source in product(options.split, options.source):
        preparation.normalize(
            Workspace(spark, options.work),
            options.input,
            split,
            source,
            _build_settings(Dialect, options),
        )


def _block(spark: SparkSession, options: Options) -> None:
    """Store all pairs that share a rare token."""
    for split in options.split:
        preparation.block(
            Workspace(spark, options.work), split, _build_settings(Blocking, options)
        )


def _cap(spark: SparkSession, options: Options) -> None:
    """Store the top candidates for each master record."""
    workspace = Workspace(spark, options.work)
    blocking_config = _build_settings(Blocking, options)
    for split in options.split:
        if options.resumable:
            preparation.cap_resumably(
                workspace, split, blocking_config, sources=options.source
            )
        else:
            preparation.cap(
                workspace,
                split,
                options.source,
                blocking_config,
                from_stored_pairs=options.from_stored_pairs,
            )


def _featurize(spark: SparkSession, options: Options) -> None:
    """Compute and store features for the capped pairs."""
    workspace = Workspace(spark, options.work)
    for split in options.split:
        preparation.featurize(
            workspace,
            split,
            options.source,
            capped=workspace.capped_units(split).read() if options.resumable else None,
        )


def _label(spark: SparkSession, options: Options) -> None:
    """Label the train features from the ground truth file."""
    true_pairs = preparation.read_true_pairs(
        spark, preparation.truth_path(options.input), _build_settings(Dialect, options)
    )
    preparation.label(Workspace(spark, options.work), true_pairs)


def _train(spark: SparkSession, options: Options) -> None:
    """Train and save a model and a pairwise threshold."""
    training.train(
        Workspace(spark, options.work), settings=_build_settings(Boosting, options)
    )


def _tune(spark: SparkSession, options: Options) -> None:
    """Replace the saved threshold with the one that gives the best entity-level validation score."""
    training.tune(Workspace(spark, options.work)).show()


def _extend(spark: SparkSession, options: Options) -> None:
    """Add trees to the saved model from the labelled features, retune its threshold and save both."""
    output_store = options.save_as and MatcherStore(spark, options.save_as)
    training.extend(
        Workspace(spark, options.work, options.matcher),
        None,
        None,
        _build_settings(Boosting, options),
        output_store,
    )


def _cross_validate(spark: SparkSession, options: Options) -> None:
    """Store out-of-fold scores for the labelled features."""
    training.cross_validate(
        Workspace(spark, options.work), settings=_build_settings(Boosting, options)
    )


def _predict(spark: SparkSession, options: Options) -> None:
    """Link the test records with a saved model and threshold."""
    workspace = Workspace(spark, options.work, options.matcher)
    matcher_paths = options.model, options.threshold_file
    if not all(matcher_paths):
        matcher_paths = [
            override or saved
            for override, saved in zip(matcher_paths, workspace.matcher.files())
        ]
    prediction.predict(
        workspace.pairs("features", "test"),
        workspace.entities("test"),
        *matcher_paths,
        options.output,
        options.max_parts,
    )


def _decide(spark: SparkSession, options: Options) -> None:
    """Store the pairs that the saved matcher classifies as candidates or matches, for use by 'evaluate'."""
    for split in options.split:
        prediction.decide(Workspace(spark, options.work, options.matcher), split)


def _evaluate(spark: SparkSession, options: Options) -> None:
    """Report the ground truth pairs retained and lost at each stored stage of the train split."""
    workspace = Workspace(spark, options.work)
    evaluation.evaluate(
        workspace, options.truth, options.report, _build_settings(Dialect, options)
    ).show()


def _calibrate(spark: SparkSession, options: Options) -> None:
    """Fit and save a calibration map from scores to match rates, using only labelled scores."""
    save_calibration(
        fit_calibration(
            spark.read.parquet(options.scores).dropna(subset=["proba", "label"])
        ),
        options.map,
    )


def _apply_calibration(spark: SparkSession, options: Options) -> None:
    """Apply a saved calibration map to scores and write the result to a new folder."""
    calibrated = apply_calibration(
        spark.read.parquet(options.scores), load_calibration(spark, options.map)
    )
    calibrated.write.parquet(options.output)


def _load_encoder(spark: SparkSession, options: Options) -> NameEncoder:
    return NameEncoder(_table(spark, "encoder_grams", options.grams))


def _embed(spark: SparkSession, options: Options) -> None:
    """Store each master record's nearest neighbours by name embedding, resuming any interrupted run."""
    workspace = Workspace(spark, options.work)
    search_config = _build_settings(NeighbourSearch, options)
    for split in options.split:
        embedding.embed_candidates(
            workspace,
            split,
            _load_encoder(spark, options),
            options.source,
            search_config,
        )


def _build_hybrid_matcher(spark: SparkSession, options: Options) -> HybridMatcher:
    settings = _build_settings(Blocking, options), _build_settings(
        NeighbourSearch, options
    )
    return HybridMatcher(
        Workspace(spark, options.work, options.matcher),
        _load_encoder(spark, options),
        *settings,
    )


def _train_hybrid(spark: SparkSession, options: Options) -> None:
    """Train and save a matcher on the token and embedding candidates of the normalised train split."""
    matcher = _build_hybrid_matcher(spark, options)
    true_pairs = preparation.read_true_pairs(
        spark, options.truth, _build_settings(Dialect, options)
    )
    matcher.train(
        matcher.work.rows("train"), true_pairs, _build_settings(Boosting, options)
    )


def _predict_hybrid(spark: SparkSession, options: Options) -> None:
    """Link the normalised test split with a saved hybrid matcher."""
    matcher = _build_hybrid_matcher(spark, options)
    matcher.predict(matcher.work.rows("test"), options.output, options.max_parts)


def _relink(spark: SparkSession, options: Options) -> None:
    """Incrementally update the results from record changes. The first run stores the scores of the normalised split."""
    workspace = Workspace(spark, options.work, options.matcher)
    links = StoredLinks(workspace, options.output, _build_settings(Blocking, options))
    if not links.is_started():
        links.start(_read_raw_records(spark, options))
    updated = links.update(_table(spark, "record_feed", options.changes))
    match_changes = updated.dropna("all", subset=["gained_ids", "lost_ids"])
    log_row_count(
        "master records with other matches",
        write_table(match_changes, workspace.path("links", "last_moves")),
    )


def _index_tokens(spark: SparkSession, options: Options) -> None:
    """Build a stored index of the blocking tokens of a normalised split."""
    TokenIndex(spark, options.index).build(
        _read_raw_records(spark, options), _build_settings(Blocking, options)
    )


def _update_tokens(spark: SparkSession, options: Options) -> None:
    """Apply upserts and deletes to a stored token index."""
    TokenIndex(spark, options.index).update(
        _table(spark, "record_feed", options.changes)
    )


def _look_up(spark: SparkSession, options: Options) -> None:
    """Look up candidates for the given master records in a stored token index and write them to a new folder."""
    index = TokenIndex(spark, options.index)
    masters = spark.read.parquet(options.masters)
    candidates = (
        index.top_candidates(masters, options.top_k)
        if options.top_k
        else index.candidates(masters)
    )
    candidates.write.parquet(options.output)


def _index_names(spark: SparkSession, options: Options) -> None:
    """Build a stored index of the name vectors of a normalised split's noisy records."""
    index = NeighbourIndex(spark, options.index, _load_encoder(spark, options))
    index.build(
        _read_raw_records(spark, options), _build_settings(NeighbourSearch, options)
    )


def _update_names(spark: SparkSession, options: Options) -> None:
    """Apply upserts and deletes to a stored name index."""
    NeighbourIndex(spark, options.index, _load_encoder(spark, options)).update(
        _table(spark, "record_feed", options.changes)
    )


def _search_names(spark: SparkSession, options: Options) -> None:
    """Search a stored name index for the given master records' nearest neighbours and write them to a new folder."""
    index = NeighbourIndex(spark, options.index, _load_encoder(spark, options))
    index.search(spark.read.parquet(options.masters), options.k).write.parquet(
        options.output
    )


def _publish_weeks(spark: SparkSession, options: Options) -> None:
    """Publish a version of the results for each unpublished week in the score log."""
    dataset = Dataset(spark, options.data)
    settings = options.threshold, options.max_parts
    publishing.publish_weeks(
        dataset.table("score_log"), dataset.entities(), options.output, *settings
    )


def _versions(spark: SparkSession, options: Options) -> None:
    """List result or matcher versions, marking the current one with '*'; --restore switches to another version."""
    releases = ReleaseStore(spark, options.folder)
    if options.restore is not None:
        releases.restore(options.restore)
    current = releases.get()
    for release in releases.all():
        print(
            "*" if release == current else " ",
            release.number,
            release.folder,
            release.label or "",
            release.facts,
        )


def _history(spark: SparkSession, options: Options) -> None:
    """Write each pair's status history across the published versions to a new folder."""
    publishing.pair_history(spark, options.folder).write.parquet(options.output)


def _ingest(spark: SparkSession, options: Options) -> None:
    """Ingest delivered lines, quarantining invalid ones."""
    maintenance.ingest(
        Workspace(spark, options.work),
        Dataset(spark, options.data).table("delivery_lines"),
    )


def _merge(spark: SparkSession, options: Options) -> None:
    """Merge the record feed into the stored noisy records."""
    dataset = Dataset(spark, options.data)
    maintenance.merge_feed(
        Workspace(spark, options.work),
        dataset.rows(sources=NOISY_SOURCES).distinct(),
        dataset.table("record_feed"),
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on incoming files, resuming from its checkpoint."""
    dataset = Dataset(spark, options.data)
    work_dir = options.work
    read_masters = partial(dataset.rows, sources=[MASTER_SOURCE])
    job = {
        "normalize": lambda: records.NormalizedChanges(spark, work_dir),
        "current-records": lambda: records.CurrentRecords(spark, work_dir),
        "token-frequencies": lambda: records.TokenFrequencies(
            spark, work_dir, dataset.rows()
        ),
        "feed-quality": lambda: records.FeedQuality(spark, work_dir),
        "candidates": lambda: matching.ArrivalCandidates(
            spark, work_dir, read_masters()
        ),
        "links": lambda: matching.RecordLinks(
            spark,
            work_dir,
            read_masters(),
            options.model or Workspace(spark, work_dir).matcher.files().model_path,
        ),
        "match-lists": lambda: matching.MatchLists(spark, work_dir),
    }[options.job]()
    trigger = {"processingTime": options.every} if options.every else {}
    job.start(
        spark.readStream.schema(SCHEMAS[job.feed]).parquet(options.inbox), **trigger
    ).awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query and show or save the result."""
    result = all_queries()[options.name](spark, options.data)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        handler: Callable,
        *path_options: str,
        splits: bool = False,
        sources: Sequence[int] = (),
        settings: Sequence[type] = (),
    ):
        subparser = subparsers.add_parser(
            handler.__name__[1:].replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_key_and_value,
            metavar="KEY=VALUE",
            help="Spark setting",
        )
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_OPTIONS[option]
            )
        if splits:
            subparser.add_argument(
                "--split", nargs=1, choices=SPLITS, default=SPLITS, help="default: both"
            )
        if sources:
            subparser.add_argument(
                "--source",
                nargs=1,
                type=int,
                choices=sources,
                default=sources,
                help="default: all",
            )
        for field in (field for cls in settings for field in dataclasses.fields(cls)):
            flag = f"--{field.name.replace('_', '-')}"
            if field.default is False:
                subparser.add_argument(
                    flag, action="store_true", help=_FLAG_OPTIONS[field.name]
                )
            else:
                subparser.add_argument(
                    flag,
                    type=type(field.default),
                    default=field.default,
                    help="default: %(default)s",
                )
        return subparser

    link = add_command(
        _link, "input", "work", "output", settings=[Blocking, Boosting, Dialect]
    )
    link.add_argument("--stage", choices=STAGES, help="run only this stage")
    add_command(
        _normalize, "input", "work", splits=True, sources=SOURCES, settings=[Dialect]
    )
    add_command(_block, "work", splits=True, settings=[Blocking])
    cap = add_command(
        _cap, "work", splits=True, sources=NOISY_SOURCES, settings=[Blocking]
    ).add_mutually_exclusive_group()
    cap.add_argument(
        "--from-stored-pairs", action="store_true", help="rank the output of 'block'"
    )
    cap.add_argument(
        "--resumable",
        action="store_true",
        help="keep finished sources and countries from earlier runs",
    )
    featurize = add_command(_featurize, "work", splits=True, sources=NOISY_SOURCES)
    featurize.add_argument(
        "--resumable", action="store_true", help="read the output of 'cap --resumable'"
    )
    add_command(_label, "input", "work", settings=[Dialect])
    add_command(_train, "work", settings=[Boosting])
    add_command(_tune, "work")
    extend = add_command(_extend, "work", settings=[Boosting])
    extend.add_argument(
        "--save-as",
        help="folder for the new matcher; default: its own, as the next version",
    )
    add_command(_cross_validate, "work", settings=[Boosting])
    predict = add_command(_predict, "work", "output")
    predict.add_argument("--threshold-file", help="default: the one in the work folder")
    decide = add_command(_decide, "work", splits=True)
    evaluate = add_command(_evaluate, "truth", "work", settings=[Dialect])
    evaluate.add_argument(
        "--report",
        help="folder for the report and the lost pairs; default: WORK/evaluation",
    )
    add_command(_calibrate, "scores", "map")
    add_command(_apply_calibration, "scores", "map", "output")
    add_command(
        _embed,
        "work",
        "grams",
        splits=True,
        sources=NOISY_SOURCES,
        settings=[NeighbourSearch],
    )
    candidate_settings = [Blocking, NeighbourSearch]
    train_hybrid = add_command(
        _train_hybrid,
        "truth",
        "work",
        "grams",
        settings=[*candidate_settings, Boosting, Dialect],
    )
    predict_hybrid = add_command(
        _predict_hybrid, "work", "grams", "output", settings=candidate_settings
    )
    relink = add_command(_relink, "work", "changes", "output", settings=[Blocking])
    link_units = add_command(
        _link_units, "input", "work", "output", settings=[Blocking, Dialect]
    )
    index_tokens = add_command(_index_tokens, "work", "index", settings=[Blocking])
    add_command(_update_tokens, "index", "changes")
    add_command(_look_up, "index", "masters", "output").add_argument(
        "--top-k", type=int, help="default: all candidates"
    )
    index_names = add_command(
        _index_names, "work", "grams", "index", settings=[NeighbourSearch]
    )
    add_command(_update_names, "grams", "index", "changes")
    search_names = add_command(_search_names, "grams", "index", "masters", "output")
    search_names.add_argument(
        "--k", type=int, help="default: as many as the index was built for"
    )
    publish_weeks = add_command(_publish_weeks, "data", "output")
    publish_weeks.add_argument(
        "--threshold", type=float, default=MATCH_THRESHOLD, help="default: %(default)s"
    )
    add_command(_versions, "folder").add_argument(
        "--restore", type=int, metavar="NUMBER"
    )
    add_command(_history, "folder", "output")
    for command in (relink, link_units, index_tokens, index_names):
        command.add_argument(
            "--split", choices=SPLITS, default="test", help="default: %(default)s"
        )
    for command in (link, predict, predict_hybrid, link_units, publish_weeks):
        command.add_argument(
            "--max-parts", type=int, help="most files per result; default: one per task"
        )
    for command in (
        extend,
        predict,
        decide,
        train_hybrid,
        predict_hybrid,
        relink,
        link_units,
    ):
        # A hybrid model must not overwrite the token model that the other commands expect in the work folder.
        is_hybrid = command in (train_hybrid, predict_hybrid)
        command.add_argument(
            "--matcher",
            required=is_hybrid,
            help="folder of the saved model and threshold",
        )
    add_command(_ingest, "data", "work")
    add_command(_merge, "data", "work")
    stream = add_command(_stream, "data", "inbox", "work")
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--every",
        help="batch interval such as '1 minute'; default: stop when caught up",
    )
    for command in (predict, stream):
        command.add_argument(
            "--model", help="saved model; default: the one in the work folder"
        )
    query = add_command(_query, "data")
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("--save", help="new Parquet folder for the rows")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    options.run(build_session(dict(options.conf)), options)
