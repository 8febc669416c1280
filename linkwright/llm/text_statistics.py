"""Text statistics and the derived metrics used by quality rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from linkwright.llm.expressions import WORD, let, split_words

REPEAT_WINDOW = 5

# Maps each metric to (numerator, denominator). The denominator is None for a raw count.
METRICS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "stops_per_word": ("n_stops", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "words": ("n_words", None),
}


def measure(statistics: Column, name: str) -> Column:
    """Compute the named metric from ``METRICS``. Never returns null: a ratio with a zero denominator is 0."""
    numerator, denominator = METRICS[name]
    return statistics[numerator] / (
        greatest(statistics[denominator], lit(1)) if denominator else 1
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over an entire non-null text. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than
    once, and ``n_stutters`` counts words identical to the preceding word.
    """

    def count_chars(char_class: str) -> Column:
        return octet_length(regexp_replace(text, f"[^{char_class}]+", ""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars(r"#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": count_chars("A-Z"),
            "n_digits": count_chars("0-9"),
            "n_stops": count_chars(".!?"),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        split_words(text),
        lambda words: let(
            lines, lambda non_blank_lines: build_counts(words, non_blank_lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    N-grams are compared by 64-bit hash. If there are duplicates, the hashes are sorted to make them adjacent.
    """

    def hash_ngram(i: Column) -> Column:
        return xxhash64(*(words[i + offset] for offset in range(REPEAT_WINDOW)))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["key"].isin(
                get(sorted_ngrams, i - 1)["key"], get(sorted_ngrams, i + 1)["key"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(hashes, lambda key, i: struct(key.alias("key"), i.alias("start")))
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )

    ngram_hashes = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), hash_ngram)
    return when(size(words) <= REPEAT_WINDOW, 0).otherwise(
        let(ngram_hashes, count_from_hashes)
    )
