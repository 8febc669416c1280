"""Reference implementations that fully recompute stored indexes and published result versions."""

from __future__ import annotations

from datetime import timedelta
from itertools import groupby

from tests.brute_force.vectors import assert_nearest
from tests.brute_force.world import get_blocking_keys, frequencies, grouped


def weekly_score_snapshots(world):
    """Yield an end-of-week snapshot of the latest score per pair for each week with a valid score."""
    rows = (
        row
        for row in world.table("score_log")
        if None not in row and row.s1_id in world.masters
    )
    rows = sorted(rows, key=lambda row: (row.scored_at, row.proba))
    snapshot = {}
    for _, week_rows in groupby(
        rows, lambda row: row.scored_at.date() - timedelta(row.scored_at.weekday())
    ):
        snapshot = snapshot | {(row.s1_id, row.o_id): row.proba for row in week_rows}
        yield snapshot


def publish_result_versions(world):
    snapshots = list(weekly_score_snapshots(world))
    for pair in snapshots[-1] if snapshots else ():
        scores = [snapshot.get(pair, 0) for snapshot in snapshots]
        statuses = [
            "match" if proba >= 0.8 else "candidate" if proba >= 0.1 else None
            for proba in scores
        ]
        for status, run in groupby(enumerate(statuses, 1), lambda entry: entry[1]):
            versions = [version for version, _ in run]
            if status:
                yield *pair, versions[0], (
                    versions[-1] if versions[-1] < len(snapshots) else None
                ), status


def build_posting_lists(records, cap=500):
    for source in (2, 3):
        source_records = [record for record in records if record.source in (1, source)]
        postings = grouped(
            ((key, r) for r in source_records for key in set(get_blocking_keys(r))),
            lambda kv: kv[0],
        )
        for key, freq in frequencies(source_records).items():
            id_lists = (
                sorted(r.id for _, r in postings[key] if r.source == side)
                for side in (1, source)
            )
            yield source, *key, freq, freq <= cap, *(
                id_lists if freq <= cap else (None, None)
            )


def maintain_token_index(world):
    return build_posting_lists(world.records(1) + world.merged)


def check_maintain_neighbour_index(rows, world):
    for _, record_id, _, origin, _ in rows:
        change_type = "updated" if record_id in world.noisy else "inserted"
        assert origin == (
            change_type if record_id in world.latest_changes else "unchanged"
        )
    neighbours = [(*row[:3], world.masters[row[0]].country, row[4]) for row in rows]
    assert_nearest(
        neighbours, world.records(1) + world.merged, world.table("encoder_grams")
    )
