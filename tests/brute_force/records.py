"""Reference implementations and checks for cleaning, profiling and updating records."""

from __future__ import annotations

from collections import Counter
from itertools import product

from tests.brute_force.strings import split_line
from tests.brute_force.world import grouped, record_of, source_of

TABLES = list(product(("train", "test"), (1, 2, 3)))
RECORD_COLUMNS = ("entity_id", "business_name", "business_address", "country")


def normalize_sources(world):
    return [
        (split, *record)
        for split, source in TABLES
        for record in world.rows(split, source)
    ]


def normalize_names(world):
    return [
        (r.source, r.id, r.full, r.core, r.words, r.devanagari, r.markers)
        for r in world.records(1, 2, 3)
    ]


def normalize_addresses(world):
    return [
        (r.source, r.id, r.place, r.tokens, r.codes) for r in world.records(1, 2, 3)
    ]


def _parse_line(line, header):
    column_names = split_line(header)
    fields = split_line(line)
    if column_names is None or any(
        column_names.count(column) != 1 for column in RECORD_COLUMNS
    ):
        return "bad_header", None
    if line == "":
        return "blank", None
    if line == header:
        return "header", None
    if fields is None or len(fields) != len(column_names):
        return "malformed", None
    values = [fields[column_names.index(column)] for column in RECORD_COLUMNS]
    return ("ok", values) if values[0] else ("no_id", None)


def ingest_deliveries(world):
    for header_line, *lines in grouped(
        sorted(world.table("delivery_lines")), lambda line: line.file_name
    ).values():
        header = header_line.line_text.removesuffix("\r").removeprefix(
            "\N{BYTE ORDER MARK}"
        )
        for line in lines:
            status, values = _parse_line(line.line_text.removesuffix("\r"), header)
            yield line.file_name, line.line_no, status, *(values or [None] * 4)


def truth_pairs(world):
    return [(*pair, source_of(pair[1])) for pair in world.truth]


def truth_audit(world):
    truth_master_ids = {
        row.source1_entity_id for row in world.table("train_ground_truth")
    }
    yield from (
        ("unknown_left", master, "") for master in truth_master_ids - set(world.masters)
    )
    yield from (
        ("no_truth_row", master, "") for master in set(world.masters) - truth_master_ids
    )
    masters_per_record = Counter(record for _, record in world.truth)
    for (master, record), occurrences in world.truth.items():
        left = world.masters.get(master)
        right = world.noisy.get(record)
        issues = {
            "unknown_right": right is None,
            "repeated_id": occurrences > 1,
            "shared_right": masters_per_record[record] > 1,
            "country_differs": left
            and right
            and (left.country is None or left.country != right.country),
        }
        yield from (
            (issue, master, record) for issue, applies in issues.items() if applies
        )


def source_profile(world):
    for split, source in TABLES:
        for country, rows in grouped(
            world.rows(split, source), lambda row: row.country
        ).items():
            records = {row.id: row for row in rows}.values()
            names = Counter(r.core for r in records if r.core)
            flags = [
                (
                    r.name is None,
                    r.address is None,
                    not r.words + r.tokens,
                    r.devanagari,
                    bool(r.codes),
                )
                for r in records
            ]
            max_lengths = [
                max((len(text) for text in texts if text is not None), default=None)
                for texts in zip(*((r.name, r.address) for r in records))
            ]
            counts = [
                len(rows),
                len(records),
                *map(sum, zip(*flags)),
                len(names),
                max(names.values(), default=0),
            ]
            yield split, source, country, *counts, *max_lengths


def country_blocks(world):
    for split, source in product(("train", "test"), (2, 3)):
        sizes = Counter(
            (record.source, record.country)
            for record in world.records(1, 2, 3, split=split)
        )
        for country in {country for _, country in sizes} - {None}:
            n_left = sizes[1, country]
            n_right = sizes[source, country]
            yield split, source, country, n_left, n_right, n_left * n_right > 0, n_left * n_right


def check_approx_frequent_tokens(rows, world):
    records = [record for table in TABLES for record in world.rows(*table)]
    assert len({row[:2] for row in rows}) == len(rows)
    for field, attribute in (("name", "words"), ("address", "tokens")):
        counts = Counter(
            token for record in records for token in getattr(record, attribute)
        )
        total = counts.total()
        reported = {row[1]: row[2:] for row in rows if row[0] == field}
        assert {
            token for token, count in counts.items() if count >= 0.002 * total
        } <= set(reported)
        for token, (estimate, reported_total) in reported.items():
            assert reported_total == total and counts[token] >= 0.001 * total
            assert abs(estimate - counts[token]) <= max(0.0005 * total, 1)


def learn_token_aliases(world):
    support, totals = Counter(), Counter()
    for left, right in world.known(world.truth):
        for field, a, b in (
            ("name", set(left.words), set(right.words)),
            ("address", set(left.tokens), set(right.tokens)),
        ):
            if len(a - b) == len(b - a) == 1:
                support[field, *(a - b), *(b - a)] += 1
                totals[field, *(b - a)] += 1
    return [
        (*alias, count, count / totals[alias[0], alias[2]])
        for alias, count in support.items()
        if count >= 3
    ]


def merge_record_changes(world):
    for r in world.merged:
        change = world.latest_changes.get(r.id)
        origin = (
            "unchanged"
            if change is None
            else "updated" if r.id in world.noisy else "inserted"
        )
        yield r.id, r.source, r.name, r.address, r.country, origin, change and change.change_id


def stream_normalize_changes(world):
    for change in world.valid_changes:
        record = record_of(change)
        yield change.change_id, record.id, record.source, change.change_kind, *record[
            4:
        ]


def stream_current_records(world):
    counts = Counter(change.entity_id for change in world.valid_changes)
    for record_id, change in world.latest_changes.items():
        is_deleted = change.change_kind == "delete"
        values = [None] * 3 if is_deleted else record_of(change)[2:5]
        yield record_id, change.change_id, is_deleted, *values, counts[record_id]


def stream_feed_quality(world):
    all_valid = set(world.valid_changes)
    groups = grouped(
        set(world.table("record_feed")),
        lambda r: (r.received_at.date(), source_of(r.entity_id) or 0),
    )
    for key, changes in groups.items():
        valid = all_valid.intersection(changes)
        upserts = [change for change in valid if change.change_kind == "upsert"]
        yield (
            *key,
            len(changes),
            len(changes) - len(valid),
            len(upserts),
            len(valid) - len(upserts),
            sum(
                (change.received_at - change.changed_at).total_seconds() > 3600
                for change in valid
            ),
            sum(not change.business_address for change in upserts),
            sum(not change.country for change in upserts),
        )
