"""Distinguish random strings from identifiers with two character-level Markov models, using DataFrame functions."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    get,
    initcap,
    instr,
    left,
    lit,
    lower,
    nvl,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sha2,
    shiftrightunsigned,
    size,
    split,
    substr,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from linkwright.llm.expressions import evaluate_once, let, text_or_empty

# State 0 is the start of a string; the characters of keys and identifiers follow in this order.
ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/_-"
NUM_STATES = len(ALPHABET) + 1

# Common source code words, so that identifiers score as non-random even if the corpus is all prose.
CODE_WORDS = """
abstract access account adapter address application archive argument array attribute authentication backup batch
binary block buffer builder cache callback channel check class client cluster column command component config
connection container content context controller copy count create current custom database debug default delete
dependency deploy development directory display document download element enable encoding environment error
event exception execute export factory field file filter format frame function generate get global group handler
header helper http image import index initialize input instance interface internal invalid item java job json key
layout length library limit link list load local lock logger lookup main manager mapping max memory message method
model module name network node number object offset option output package page parameter parse path payload policy
pool process production project property provider proxy public query queue read record registry release remote
request resource response result retry row runtime schema search security server service session set setup size
source start state status storage stream string support system table target task template test thread timeout
type update upload user util validate value variable version view widget window worker wrapper write zone
"""

# Weight of the uniform distribution mixed into each model, which limits the impact of one unseen transition.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of each state transition in random versus non-random strings."""

    log_ratios: tuple[float, ...]

    def score(self, candidate: Column) -> Column:
        """Return a string's log-likelihood ratio in nats; a positive score means it is more likely random."""
        lookup = split(
            lit(",".join(f"{ratio:.4f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        return aggregate(
            _transitions(candidate), lit(0.0), lambda acc, bigram: acc + lookup[bigram]
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both models on the ``sample`` and ``is_random`` columns, ignoring rows where either is null.

    Transitions are counted in Spark, so at most two tables of ``NUM_STATES ** 2`` counts reach the driver.
    """
    bigrams = samples.dropna(subset=["sample", "is_random"]).select(
        "is_random", explode(_transitions(col("sample")))
    )
    counts, totals = Counter(), Counter()
    for is_random, bigram, count in bigrams.groupBy(bigrams.columns).count().collect():
        counts[is_random, bigram] += count
        totals[is_random, bigram // NUM_STATES] += count

    def estimate_prob(is_random: bool, bigram: int) -> float:
        observed_prob = (counts[is_random, bigram] + 1 / NUM_STATES) / (
            totals[is_random, bigram // NUM_STATES] + 1
        )
        return (1 - _SMOOTHING) * observed_prob + _SMOOTHING / NUM_STATES

    ratios = (
        math.log(estimate_prob(True, bigram) / estimate_prob(False, bigram))
        for bigram in range(NUM_STATES**2)
    )
    return RandomnessModel(tuple(ratios))


def generate_training_samples(
    trusted: DataFrame, samples_per_source: int = 10_000
) -> DataFrame:
    """Generate synthetic training data, with at most ``samples_per_source`` rows from each of three sources.

    Random samples use common key alphabets. Non-random samples are identifiers in common naming
    styles, built from ``CODE_WORDS`` and from the words of the ``trusted`` documents.
    """
    spark = trusted.sparkSession
    words = split(lit(" ".join(CODE_WORDS.split())), " ")
    sampled_words = (
        words[pmod(xxhash64("id", lit(position)), size(words))] for position in range(3)
    )
    code_phrases = spark.range(samples_per_source).select(
        concat_ws(" ", *sampled_words).alias("phrase")
    )
    matches = regexp_extract_all(
        lower(text_or_empty()), lit(r"(?<!\S)[a-z]{2,20}(?: [a-z]{2,20}){2}(?!\S)"), 0
    )
    prose_phrases = (
        trusted.select(explode(matches).alias("phrase"))
        .orderBy(xxhash64("phrase"))
        .limit(samples_per_source)
    )
    identifiers = code_phrases.union(prose_phrases).select(
        _format_identifier(col("phrase")).alias("sample"), lit(False)
    )
    return (
        _random_strings(spark, samples_per_source)
        .withColumn("is_random", lit(True))
        .union(identifiers)
    )


def _transitions(sample: Column) -> Column:
    def encode_bigrams(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: nvl(get(states, i - 1), lit(0)) * NUM_STATES + state,
        )

    characters = regexp_extract_all(sample, lit("(?s)."), 0)
    return let(
        transform(characters, lambda character: instr(lit(ALPHABET), character)),
        encode_bigrams,
    )


def _choose_by_hash(key: Column, *options: Column) -> Column:
    return elt((pmod(F.hash(key), lit(len(options))) + 1), *options)


def _format_identifier(phrase: Column) -> Column:
    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    digits = shiftrightunsigned(xxhash64(phrase, lit("digits")), 1).cast("string")
    return _choose_by_hash(
        phrase,
        *(join_words(phrase, separator) for separator in ("", "_", "-", "/")),
        *(join_words(upper(phrase), separator) for separator in ("", "_")),
        join_words(initcap(phrase), ""),
        concat(left(phrase, lit(1)), substr(join_words(initcap(phrase), ""), lit(2))),
        concat(join_words(initcap(phrase), ""), right(digits, lit(2))),
        concat(join_words(phrase, "_"), lit("_"), right(digits, lit(4))),
        regexp_replace(digits, r"(\d{4})(?=\d)", "$1-"),
        digits,
    )


def _random_strings(spark: SparkSession, count: int) -> DataFrame:
    hex_digest = col("hexadecimal")
    base64 = left(F.base64(unhex(hex_digest)), lit(32))
    alphanumeric = translate(base64, "+/", "")
    sample = _choose_by_hash(
        col("id"),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        lower(alphanumeric),
        upper(alphanumeric),
        left(hex_digest, lit(32)),
        upper(left(hex_digest, lit(32))),
    )
    hashes = spark.range(count).select(
        "id", evaluate_once(sha2(col("id").cast("string"), 256)).alias("hexadecimal")
    )
    return hashes.select(sample.alias("sample"))
