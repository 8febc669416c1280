"""Detect and redact secrets in text using only DataFrame functions, with no shuffle.

Regex patterns detect secrets with a known format. Any other long sequence of key characters is scored by
the character-level Markov models and reported as kind ``random`` if its score reaches the threshold.
"""

from __future__ import annotations

import codecs
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    length,
    lit,
    nvl,
    regexp_extract,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from linkwright.llm.expressions import evaluate_once, let, prefix_scan, text_or_empty
from linkwright.llm.randomness import (
    RandomnessModel,
    generate_training_samples,
    train_randomness_model,
)
from linkwright.llm.tables import sample_labelled_documents

RANDOM = "random"


@dataclass(frozen=True)
class Pattern:
    """A secret detection regex, evaluated with leftmost, non-overlapping matching.

    Capture ``group`` holds the secret. It must end the match and have at least ``min_length`` characters.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Pattern("access", "AKIA[A-Z0-9]{12,}"),
    Pattern("hex", "[0-9a-f]{32,}"),
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using regex patterns and a randomness model.

    A sequence of at least ``min_length`` key characters is a secret if it scores at least ``min_score`` nats.
    """

    model: RandomnessModel
    patterns: tuple[Pattern, ...] = PATTERNS
    min_length: int = 16
    min_score: float = 10.0

    def spans(self, text: Column, whole_matches: bool = False) -> Column:
        """Return the secrets in a non-null text as structs of ``kind``, ``start`` and ``end``.

        Offsets are zero-based code points, with ``end`` exclusive. Spans are sorted by start, then by pattern
        order, with ``random`` last. They may overlap, but a pattern's secret is not reported again as ``random``.
        With ``whole_matches``, a span also includes the matched prefix, such as ``password=``.
        """
        random_pattern = Pattern(
            RANDOM, f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{self.min_length},}}"
        )
        random_matches = F.filter(
            _find_matches(text, random_pattern),
            lambda match: self.model.score(match["secret"]) >= self.min_score,
        )
        kinds = lit([pattern.kind for pattern in (*self.patterns, random_pattern)])

        def append_random_spans(pattern_matches: Column) -> Column:
            packed_spans = transform(
                pattern_matches,
                lambda matches: matches["whole" if whole_matches else "place"],
            )
            return array_append(
                packed_spans,
                array_except(
                    random_matches["place"], flatten(pattern_matches)["place"]
                ),
            )

        def unpack_spans(packed_spans: Column, rank: Column) -> Column:
            return transform(
                packed_spans,
                lambda packed: struct(
                    shiftright(packed, 32).alias("start"),
                    rank.alias("rank"),
                    (packed % (1 << 32)).alias("end"),
                ),
            )

        spans_by_kind = let(
            array(*(_find_matches(text, pattern) for pattern in self.patterns)),
            append_random_spans,
        )
        return transform(
            sort_array(flatten(transform(spans_by_kind, unpack_spans))),
            lambda span: struct(
                kinds[span["rank"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )


def train_scanner(
    documents: DataFrame, labels: DataFrame, max_documents: int = 500
) -> SecretScanner:
    """Train a scanner, learning ordinary words from a deterministic sample of up to ``max_documents`` with ``quality`` 1."""
    high_quality_df = sample_labelled_documents(
        documents, labels, max_documents, quality=1
    )
    return SecretScanner(
        train_randomness_model(generate_training_samples(high_quality_df))
    )


def find_secrets(
    documents: DataFrame, scanner: SecretScanner, whole_matches: bool = False
) -> DataFrame:
    """Return one row per document with ``doc_id`` and ``secrets``, the spans detected in its full text.

    Null or empty text has no spans. Null ids and duplicate rows are preserved, and other columns are ignored.
    Empty input returns no rows.
    """
    return documents.select(
        "doc_id",
        evaluate_once(scanner.spans(text_or_empty(), whole_matches)).alias("secrets"),
    )


def redact_secrets(
    documents: DataFrame, scanner: SecretScanner, marker: str = "<SECRET>"
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``, merging overlapping or adjacent spans.

    All rows and columns are preserved. Text without secrets, including null text, is unchanged.
    If an ``n_chars`` column exists, it is recomputed for redacted rows.
    """
    df = documents.select(struct("*").alias("row"), text_or_empty().alias("text"))
    df = df.select("*", evaluate_once(scanner.spans(col("text"))).alias("secrets"))
    redacted = when(
        size("secrets") > 0, _redact_spans(col("text"), col("secrets"), marker)
    )
    df = df.select("row", evaluate_once(redacted).alias("redacted"))
    row = col("row").withField("text", coalesce("redacted", "row.text"))
    if "n_chars" in documents.columns:
        row = row.withField("n_chars", coalesce(length("redacted"), "row.n_chars"))
    return df.select(row.alias("row")).select("row.*")


def _find_matches(text: Column, pattern: Pattern) -> Column:
    """Return a struct per match with the ``secret``, its span (``place``) and the full match's span (``whole``).

    Each span is packed into a long, with the start in the high 32 bits and the end in the low 32 bits.
    Spark does not return offsets for all regex matches, so they come from a prefix sum of match and gap lengths.
    """

    def build_match_struct(match: Column, end: Column) -> Column:
        secret = (
            regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        secret_span, match_span = (
            shiftleft(end.cast("long") - length(part), 32) + end
            for part in (secret, match)
        )
        return struct(
            secret.alias("secret"),
            secret_span.alias("place"),
            match_span.alias("whole"),
        )

    def add_offsets(raw_matches: Column) -> Column:
        gaps = when(
            size(raw_matches) > 0,
            F.slice(split(text, pattern.regex), 1, size(raw_matches)),
        ).otherwise(raw_matches)
        offset_deltas = zip_with(
            gaps, raw_matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(
            raw_matches, prefix_scan(offset_deltas, operator.add), build_match_struct
        )

    matches = let(regexp_extract_all(text, lit(pattern.regex), 0), add_offsets)
    return F.filter(
        matches, lambda match: length(match["secret"]) >= pattern.min_length
    )


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each group of overlapping or adjacent spans with ``marker``.

    Slices a fixed-width UTF-32 copy, because every slice of a UTF-8 string would rescan it from the start.
    """

    def build_redacted_text(utf32_text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = substring(
                utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            # The decoder strips a leading BOM, so prepend one to preserve any BOM in the text itself.
            return decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

        def get_preceding_text(span: Column, i: Column) -> Column:
            previous_end = nvl(get(max_ends, i - 1), lit(0))
            return when(
                (i == 0) | (span["start"] > previous_end),
                slice_text(previous_end, span["start"]),
            )

        trailing_text = slice_text(element_at(max_ends, -1), length(text))
        return array_join(
            array_append(transform(spans, get_preceding_text), trailing_text), marker
        )

    running_max_ends = prefix_scan(spans["end"], greatest)
    return let(
        encode(text, "UTF-32"),
        lambda utf32_text: let(
            running_max_ends, lambda max_ends: build_redacted_text(utf32_text, max_ends)
        ),
    )
