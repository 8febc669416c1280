"""A small dataset of edge cases. All businesses and malformed text are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 1, 22, 30)
SYLLABLES = "ka ri mo ta ve lu sha no pi den".split()
INDUSTRIES = ["Foods", "Café", "Motors", "Textiles Group"]
LEGAL_SUFFIXES = ["", " Inc.", " Pvt. Ltd.", " & Co", " Limited"]
EDGE_CASE_COUNTRIES = [
    "us",
    "",
    "US ",
    "a/b",
    "a_b",
    "a b",
    "Côte d'Ivoire",
    "01",
    "x=%2F",
    "NULL",
    None,
]
COUNTRIES = ["US"] * 9 + ["India"] * 3 + EDGE_CASE_COUNTRIES

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "N/A",
    '"',
    '""',
    ' "quoted" \\ back\\slash\\',
    "tab\there",
    "line\nbreak",
    "return\rand\r\nboth\r",
    "#12, M.G. Road, Pune 411001",
    "Co Co Ltd",
    "L.L.C. Tata Tata",
    "Zovu™ Inc",
    "Straße Øst ﬁne Ａｒｔ",
    "İSTANBUL ΟΔΟΣ Σ",
    "शर्मा किराना ट्रेडर्स ११०००१",
    "№ 5 Rue d'E\N{COMBINING ACUTE ACCENT}té",
    "1234 12345 1234567 12345 94105-1234 411 001",
    "zero\N{ZERO WIDTH SPACE}width\N{NO-BREAK SPACE}and\N{IDEOGRAPHIC SPACE}wide\x1fgap\x85next\N{LINE SEPARATOR}line",
    "🛒🛒 商店 한국 ＆ 🛒",
    "\N{BYTE ORDER MARK}marked",
    "nul\x00inside",
    "., #",
]


def _add_typo(rng: random.Random, text: str) -> str:
    pos = rng.randrange(len(text))
    return text[:pos] + rng.choice(["", "x", "é", text[pos] * 2]) + text[pos + 1 :]


def _make_noisy_copy(
    rng: random.Random, name: str, address: str, country: str | None
) -> tuple:
    name = rng.choice(
        [
            name,
            name.upper(),
            _add_typo(rng, name),
            _add_typo(rng, _add_typo(rng, name)),
            name.replace(" ", ""),
        ]
    )
    address = rng.choice(
        [
            address,
            address,
            address.replace("Road", "Rd."),
            _add_typo(rng, address),
            "Road",
            None,
        ]
    )
    return name, address, country if rng.random() < 0.9 else rng.choice(COUNTRIES)


class _Split:
    """The three source tables and ground-truth pairs of one split. IDs vary in length."""

    def __init__(self, rng: random.Random, num_businesses: int):
        self.tables = {1: [], 2: [], 3: []}
        self.truth = {}
        self._numbers = count(1, 7)
        for _ in range(num_businesses):
            brand, street = (
                "".join(rng.choices(SYLLABLES, k=size)).title() for size in (3, 2)
            )
            name = f"{brand} {rng.choice(INDUSTRIES[:1] * 4 + INDUSTRIES)}{rng.choice(LEGAL_SUFFIXES)}"
            values = (
                name,
                f"#{rng.randint(1, 60)}, {street} Road, {rng.randint(99950, 100050)}",
                rng.choice(COUNTRIES),
            )
            match_ids = [
                self.add(rng.choice((2, 3)), *_make_noisy_copy(rng, *values))
                for _ in range(rng.choice((0, 2, 3, 4, 5)))
            ]
            self.truth[self.add(1, *values)] = match_ids
        for text, other in zip(
            EDGE_CASE_TEXTS, rng.sample(EDGE_CASE_TEXTS, len(EDGE_CASE_TEXTS))
        ):
            self.truth[self.add(1, text, text, "US")] = [
                self.add(2, text, other, "US"),
                self.add(3, other, text, "US"),
            ]

    def add(
        self, source: int, name: str | None, address: str | None, country: str | None
    ) -> str:
        record_id = f"S{source}-{next(self._numbers)}"
        self.tables[source].append((record_id, name, address, country))
        return record_id


def _add_edge_cases(split: _Split, rng: random.Random) -> list[tuple[str, str, float]]:
    """Add tokens at the frequency cap, long texts, shared values and long chains; return the scores they require."""
    # "z" occurs exactly 500 times against source 2 and 501 times against source 3; "road" exceeds the cap in one source.
    split.truth[split.add(1, "Z", None, "Edge")] = [
        split.add(2, "z " * 499, None, "Edge"),
        split.add(3, "z " * 500, "", "Edge"),
    ]
    split.add(2, None, "road " * 500, "US")
    split.add(1, "Only Here", "1 Lone Road", "Fiji")
    split.add(1, "Nothing", None, "Apart")
    split.add(3, "Shared", None, "Apart")

    long_text = " ".join("".join(rng.choices(SYLLABLES, k=2)) for _ in range(70))
    for text in (long_text, _add_typo(rng, long_text)):
        split.truth[split.add(1, text, text, "India")] = [
            split.add(2, _add_typo(rng, text), text[:130], "India")
        ]
    for group_size, name in ((40, "Forty Branches"), (41, "Too Many Branches")):
        for branch in range(group_size):
            split.add(2 + branch % 2, name, f"{group_size} {branch}", "Branches")

    # Adjacent records in this chain alternately share a name or an address; each end matches a competing master.
    chain = [
        split.add(2 + i % 2, f"link{i // 2}", f"stop{(i + 1) // 2}", "Chain")
        for i in range(61)
    ]
    for i in range(100, 140):
        split.add(2, f"link{i // 2}", f"stop{(i + 1) // 2}", "Chain")
    scores = [("S1-zz", chain[0], 0.8), ("S1-zy", chain[-1], 0.9)]

    # A path with decreasing scores: whether greedy matching selects a pair depends on all preceding pairs.
    path = [split.add(1 + i % 2, f"Rung {i}", None, "Ladder") for i in range(60)]
    return scores + [
        (*sorted(path[i : i + 2]), 0.99 - i / 1000) for i in range(len(path) - 1)
    ]


def _truth_rows(split: _Split, rng: random.Random) -> list[tuple]:
    noisy_ids = [row[0] for source in (2, 3) for row in split.tables[source]]
    rows = [("S1-unknown", f"{noisy_ids[0]},S3-0")]
    for master_id, match_ids in split.truth.items():
        extra_ids = rng.choice(
            [[]] * 12
            + [
                match_ids[:1],
                [""],
                ["S2-0"],
                ["s2-8"],
                ["\tS3-1"],
                [rng.choice(noisy_ids)],
            ]
        )
        if rng.random() < 0.97:
            rows.append(
                (
                    master_id,
                    rng.choice([",", ",", " , "]).join(match_ids + extra_ids)
                    or rng.choice(["", None]),
                )
            )
    return rows


def _score_rows(
    split: _Split, required_scores: list[tuple[str, str, float]], rng: random.Random
) -> list[tuple]:
    master_ids = list(split.truth)
    noisy_ids = [
        record_id for match_ids in split.truth.values() for record_id in match_ids
    ]
    pairs = [
        (master_id, record_id, rng.uniform(0.6, 1))
        for master_id, match_ids in split.truth.items()
        for record_id in match_ids[:3]
    ]
    pairs += [
        (
            rng.choice([*master_ids, "S1-0"]),
            rng.choice([*noisy_ids, "S2-0", "X"]),
            rng.random(),
        )
        for _ in range(400)
    ]
    pairs += [(master_ids[3], record_id, rng.random() ** 2) for record_id in noisy_ids]
    rows = [(*pair, START) for pair in required_scores] + [
        (master_ids[0], 'S2-"odd"\tid', 0.9, START),
        (master_ids[0], "other", 1.0, START),
    ]
    for master_id, record_id, proba in pairs + rng.sample(pairs, 150):
        proba = rng.choice(
            [proba] * 12 + [round(proba, 1)] * 4 + [None, 0.0, 0.1, 0.8, 1.0]
        )
        rows.append(
            (
                master_id,
                record_id,
                proba,
                rng.choice(
                    [None] + [START + timedelta(hours=5 * step) for step in range(12)]
                ),
            )
        )
    return rows + rng.sample(rows, 40)


def _feed_rows(split: _Split, rng: random.Random) -> list[tuple]:
    noisy_rows = split.tables[2] + split.tables[3]
    ids = (
        [row[0] for row in rng.sample(noisy_rows, 70)]
        + [noisy_rows[0][0]] * 30
        + [f"S3-new{i}" for i in range(15)]
    )
    rows = []
    for change_id in rng.sample(range(1, 1000), 220):
        changed_at = START + timedelta(hours=rng.randrange(30))
        rows.append(
            (
                change_id,
                rng.choice([*ids, None, None, "S1-1", "s2-8", ""]),
                rng.choice(["upsert"] * 20 + ["delete"] * 6 + ["UPSERT", None]),
                *rng.choice(noisy_rows[:150] + split.tables[1])[1:],
                rng.choice([changed_at] * 20 + [None]),
                changed_at
                + timedelta(seconds=rng.choice([-50, 5, 3600, 3600.000001, 400_000])),
            )
        )
    rows.append((1000, "S2-over-the-cap", "upsert", "z", None, "Edge", START, START))
    return rows + rng.sample(rows, 20)


def _delivery_rows() -> list[tuple]:
    header = "entity_id\tbusiness_name\tbusiness_address\tcountry"
    body = [
        "S2-1\tPlain\t1 Road\tUS",
        "S2-1\tPlain\t1 Road\tUS",
        'S2-2\t"tab\tand ""quotes"""\t\t""\r',
        'S2-3\tinner "quote\t spaced \tUS\r\r',
        'S2-4\t"unclosed\tx\tUS',
        'S2-5\t"early" close\tx\tUS',
        'S2-6\t"""\tx\tUS',
        'S2-7\t"' + 'a""' * 20_000 + '"\tx\tUS',
        "S2-8\ttoo\tfew",
        "S2-9\ttoo\tmany\tfields\there",
        "\tno\tid\tUS",
        '""\tno\tid\tUS',
        "",
        "\r",
        header,
    ]
    headers = {
        "plain": header,
        "marked": f"\N{BYTE ORDER MARK}{header}\r",
        "reordered/1": '"country"\tbusiness_name\t\tbusiness_address\tentity_id',
        "lacking": "entity_id\tname\tcountry",
        "doubled": f"{header}\tcountry",
        "broken": f'{header}\t"extra',
        "blank": "",
    }
    rows = [
        (name, 3 * i + 5, line)
        for name, header_line in headers.items()
        for i, line in enumerate([header_line, *body])
    ]
    return [*rows, ("header only", 0, header)]


def write_tables(
    output_dir: Path, template_dir: str, tables: dict[str, list[tuple]]
) -> str:
    """Write ``tables`` as Parquet using the schemas in ``template_dir``, and copy its model and encoder unchanged."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            ),
            output_dir / f"{name}.parquet",
        )
    for name in ("matcher_nodes", "encoder_grams"):
        pq.write_table(
            pq.read_table(f"{template_dir}/{name}.parquet"),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    train, test = _Split(rng, 130), _Split(rng, 40)
    required_scores = _add_edge_cases(train, rng)
    tables = {
        "train_ground_truth": _truth_rows(train, rng),
        "score_log": _score_rows(train, required_scores, rng),
        "record_feed": _feed_rows(train, rng),
        "delivery_lines": _delivery_rows(),
    }
    for name, split in (("train", train), ("test", test)):
        for source, rows in split.tables.items():
            tables[f"{name}_source{source}"] = rows + (
                rng.choices(rows, k=15) if source > 1 else []
            )
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
