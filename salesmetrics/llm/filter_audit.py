"""How filters of a corpus interact: what each removes alone, after others, and in every order.

Duplicates are the costly filter, since finding the first copy of a text compares whole texts.
A counting Bloom filter of all texts, made of sums that Spark merges, clears the texts that
certainly occur once, so that only possible repeats are shuffled. Every document's failed
filters become one short string, and all orders are worked out from the counts per string.
"""

from __future__ import annotations

import math
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.tables import stored

# Filter letters and when a text with its array of words fails them.
TEXT_FILTERS = {
    "A": "size(words) < 100",
    "B": "100L * size(array_distinct(words)) < 80L * size(words)",
    "C": "100L * length(regexp_replace(text, '[^A-Z]+', '')) > 10L * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
DUPLICATE = "E"
FILTERS = "".join(TEXT_FILTERS) + DUPLICATE

BLOCK_COUNTERS = 1 << 15
COUNTERS_PER_TEXT = 16
MOST_BLOCKS = 1 << 14  # each a bitmap of 4 KB once its counters are merged


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The effect of every filter at every place of every order, per value of ``lang``.

    The filters: A, under 100 words; B, fewer than 80 distinct words in 100; C, over 10 capitals
    A-Z in 100 characters; D, one of ``#$%&*|``; E, the same text as a document with a smaller
    id, whether that one is removed or not. Words are runs of characters other than ASCII white
    space. A null text counts as empty, a null ``lang`` as the empty string, a null id as larger
    than all others. ``labels`` needs ``doc_id``, ``quality`` and ``toxic``; repeated labels
    count once, and documents without one are neither good nor toxic. Other columns are ignored.
    An empty table gives no rows.

    Returns for each ``part`` (the ``lang``), ``filter_order`` (such as ``BADCE``) and ``step``
    (1 to 5) counts of documents: ``kept`` after this step, ``removed`` here, ``redundant`` (they
    fail this filter but went earlier), ``unique_fails`` (they fail this filter alone),
    ``good_lost`` and ``toxic_lost`` (removed here), and ``shapley``, the documents that this
    filter removes, summed over all orders.
    """
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(x) == 1).cast("long")).alias(x) for x in ("quality", "toxic")))
    counts = with_failures(documents).join(marks, "doc_id", "left").groupBy("part", "failed")
    return every_order(counts.agg(F.count("*").alias("n"), *(F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("quality", "toxic"))))


def with_failures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``failed``: the letters of the filters that a document fails, in order."""
    texts = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.xxhash64("text"))
    words = texts.withColumn("words", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda x: x != ""))
    failed = F.concat(*(F.when(F.expr(rule), letter).otherwise("") for letter, rule in TEXT_FILTERS.items()))
    judged = stored(words.select("doc_id", "part", "digest", failed.alias("failed")))

    counters = stored(repeated_counters(judged))
    repeats = with_repeat_mark(texts, counters).where("may_repeat")
    firsts = repeats.groupBy("text").agg(F.min("doc_id").alias("first_id"))
    firsts = firsts.select("first_id", F.xxhash64("text").alias("first_digest"), F.lit(True).alias("is_first"))
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest"))
    later = F.col("may_repeat") & F.col("is_first").isNull()
    marked = with_repeat_mark(judged, counters).join(firsts, same, "left")
    return marked.select("doc_id", "part", F.concat("failed", F.when(later, DUPLICATE).otherwise("")).alias("failed"))


def repeated_counters(digests: DataFrame) -> DataFrame:
    """The counters of a counting Bloom filter that were raised more than once: a bitmap per block.

    All counters of a text lie in one block. There are at most ``MOST_BLOCKS`` blocks, so that
    the bitmaps can be broadcast; beyond some hundred million texts they clear fewer of them.
    """
    blocks = min(MOST_BLOCKS, digests.count() * COUNTERS_PER_TEXT // BLOCK_COUNTERS + 1)
    raised = digests.select(F.pmod("digest", F.lit(blocks)).alias("block"), F.explode(F.array(*counters_of("digest"))).alias("counter"))
    repeated = raised.groupBy("block", "counter").agg(F.count("*").alias("n")).where("n > 1")
    return repeated.groupBy("block").agg(F.bitmap_construct_agg("counter").alias("bitmap"), F.lit(blocks).alias("blocks"))


def with_repeat_mark(digests: DataFrame, counters: DataFrame) -> DataFrame:
    """Adds ``may_repeat``: false for texts that certainly occur once."""
    blocks = counters.select("blocks").first()
    known = F.broadcast(counters.select("block", "bitmap"))
    joined = digests.withColumn("block", F.pmod("digest", F.lit(blocks[0] if blocks else 1))).join(known, "block", "left")
    raised = [F.bit_get(F.conv(F.hex(F.substring("bitmap", F.floor(x / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int"), (x % 8).cast("int")) == 1 for x in counters_of("digest")]
    return joined.withColumn("may_repeat", F.coalesce(raised[0] & raised[1] & raised[2], F.lit(False))).drop("block", "bitmap")


def counters_of(digest: str) -> list[Column]:
    """The places of a text's three counters in its block."""
    second = F.xxhash64(digest)
    return [F.shiftright(second, shift).bitwiseAND(F.lit(BLOCK_COUNTERS - 1)) for shift in (0, 15, 30)]


def every_order(counts: DataFrame) -> DataFrame:
    """The result of ``audit`` from ``n``, ``quality`` and ``toxic`` documents per ``part`` and ``failed``."""
    orders = F.split(F.lit(" ".join(map("".join, permutations(FILTERS)))), " ")
    steps = counts.withColumn("filter_order", F.explode(orders)).select("*", F.posexplode(F.split("filter_order", "")).alias("place", "letter"))
    fails = F.contains("failed", "letter")
    gone = F.expr("translate(failed, left(filter_order, place), '') != failed")
    total = lambda rows, value="n": F.sum(F.when(rows, F.col(value)).otherwise(0))
    return steps.groupBy("part", "filter_order", (F.col("place") + 1).alias("step")).agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("letter")).alias("unique_fails"),
        total(fails & ~gone, "quality").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in equally many orders.
        F.sum(F.when(fails, F.expr(f"n * {math.factorial(len(FILTERS))} div length(failed)")).otherwise(0)).alias("shapley"),
    )
