"""Spelling variants: words one edit apart, and the frequent form that each stands for.

One edit leaves one half of a word whole. So the shorter word of a pair gives its two halves, the
other its pieces at the places where such a half can lie after the edit, at most one further on.
Words that share a piece are compared exactly. (Qin et al., "Efficient Exact Edit Similarity Query
Processing with the Asymmetric Signature Scheme", 2011.)
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.tables import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every word in the whole texts, repeats included.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case. A null
    text has none. Other columns are ignored.
    """
    return documents.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))).alias("word"))


def variants(words: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Which frequent form each ``word`` of a table of occurrences is a variant of.

    Words of under ``min_length`` characters or ``min_count`` occurrences, and nulls, are left
    out. Two words are near if one inserted, deleted or replaced character turns one into the
    other. A word's ``form`` is its near word with the most occurrences (ties: the first in
    code-point order) if that has at least ``times`` as many, and else null. ``times`` must be
    over 1. ``root`` is the last word of the chain of forms, the word itself if it has no form.

    Returns a row per word: ``word``, ``form``, ``root``, ``n`` (its occurrences), ``n_near`` (its
    near words) and ``form_n``. An empty table gives no rows.
    """
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.where(F.col("n") >= min_count))
    pairs = near_pairs(counted)
    both = pairs.union(pairs.select("other", "other_n", "word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), F.col("other").alias("word")))
    joined = counted.join(both.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")), "word", "left")
    frequent = -F.col("best.minus_n") >= times * F.col("n")
    formed = joined.select(
        "word",
        F.when(frequent, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.minus_n")).alias("form_n"),
    )
    formed = stored(formed)
    ends = chain_ends(formed.where("form is not null").select("word", F.col("form").alias("root")), longest_chain(counted, times))
    return formed.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) one edit apart, each once, the second as ``other`` and ``other_n``."""
    halves = words.select("word", "n", F.expr("length(word) as size"), F.expr("inline(array(struct(0 as start, left(word, length(word) div 2) as piece), struct(length(word) div 2 as start, substr(word, length(word) div 2 + 1) as piece)))"))
    shifts = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(F.array(F.lit(0), F.lit(1))).alias("longer")).withColumn("size", F.expr("length(other) - longer"))
    shifts = shifts.withColumn("shift", F.explode(F.expr("sequence(0, longer)")))
    pieces = shifts.select("other", "other_n", "size", F.expr("inline(array(struct(0 as start, substr(other, shift + 1, size div 2) as piece), struct(size div 2 as start, substr(other, shift + size div 2 + 1, size - size div 2) as piece)))"))
    near = halves.join(pieces, ["size", "start", "piece"]).where("(length(word) < length(other) or word < other) and levenshtein(word, other, 1) = 1")
    return near.select("word", "n", "other", "other_n").distinct()


def longest_chain(words: DataFrame, times: int) -> int:
    """How many forms can follow one another, when each occurs ``times`` as often as the one before."""
    least, most = words.agg(F.min("n"), F.max("n")).first()
    return math.ceil(math.log(most / least, times)) if least else 0


def chain_ends(links: DataFrame, longest: int) -> DataFrame:
    """``links`` (``word``, ``root``) with every ``root`` moved to the end of its chain, in steps that double."""
    reached = 1
    while reached < longest:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        reached *= 2
    return links
