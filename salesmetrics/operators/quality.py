"""Data-quality operators over sale messages.

None of these filter the KPIs: they report on, or copy out, the messages that the KPI
jobs count as they are.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmetrics.functions.parsing import decode_utf8, with_parsed_events
from salesmetrics.session import materialize

FAULT_CATEGORIES = [
    "null_value", "unparseable", "null_order_id", "null_product_id", "null_country",
    "null_price", "null_quantity", "null_event_time", "negative_quantity", "clean",
]


def with_message_checks(messages: DataFrame) -> DataFrame:
    """Decode and parse ``value``, keeping ``value_text``, ``is_object`` and ``utf8_ok``."""
    df = messages.withColumns({
        "value_text": decode_utf8(F.col("value")),
        "utf8_ok": F.is_valid_utf8(F.col("value").cast("string")),
    })
    return with_parsed_events(df, "value_text", keep_object_flag=True)


def dead_letters(messages: DataFrame) -> DataFrame:
    """Messages that cannot be read as a sale event, with the first reason that applies.

    Reasons: ``null_value``, ``invalid_utf8`` (bytes that are not UTF-8), ``not_json``
    (not one JSON object). A valid object with null or mistyped fields is not listed.
    """
    df = with_message_checks(messages)
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("utf8_ok"), F.lit("invalid_utf8"))
              .when(~F.col("is_object"), F.lit("not_json")))
    return (df.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "reason", "value_text"))


def fault_report(messages: DataFrame) -> DataFrame:
    """Message counts per topic and fault category; every category is listed, zeros included.

    One pass: per-message flags summed per topic (partial aggregation), then unpivoted.
    """
    df = with_message_checks(messages)
    is_null_value = F.col("value").isNull()
    unparseable = ~is_null_value & ~F.col("is_object")
    parsed = F.col("is_object")
    faults = {
        "null_order_id": F.col("order_id").isNull(),
        "null_product_id": F.col("product_id").isNull(),
        "null_country": F.col("country").isNull(),
        "null_price": F.col("price").isNull(),
        "null_quantity": F.col("quantity").isNull(),
        "null_event_time": F.col("event_time").isNull(),
        "negative_quantity": F.coalesce(F.col("quantity") < 0, F.lit(False)),
    }
    any_fault = F.lit(False)
    for cond in faults.values():
        any_fault = any_fault | cond
    flags = {"null_value": is_null_value, "unparseable": unparseable}
    flags.update({k: parsed & v for k, v in faults.items()})
    flags["clean"] = parsed & ~any_fault
    sums = df.groupBy("topic").agg(*[F.sum(c.cast("bigint")).alias(k) for k, c in flags.items()])
    stacked = sums.unpivot("topic", FAULT_CATEGORIES, "category", "messages")
    return stacked.select("topic", "category", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"))


def duplicate_order_ids(events: DataFrame) -> DataFrame:
    """Order ids carried by two or more messages, with their count of distinct payloads.

    Two explicit aggregation steps keep a hot id from landing in one task: first by
    (id, payload), which spreads the id's payloads over many tasks, then by id, whose
    map-side combine sends one partial row per id per task. Payloads are compared by
    their SHA-256 digest (32 bytes instead of the whole message in the shuffle; a
    collision between different payloads is not a practical possibility).
    """
    digest = F.unhex(F.sha2(F.col("value"), 256))
    # Messages without an id count as none; filtering them out would parse every message twice.
    by_payload = events.groupBy("order_id", digest.alias("_payload")).agg(F.count("order_id").alias("_n"))
    per_id = by_payload.groupBy("order_id").agg(
        F.sum("_n").cast("bigint").alias("messages"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_payloads"),
    )
    return per_id.filter(F.col("messages") >= 2)


def normal_form(s: str | None) -> str | None:
    """NFKC form, Unicode white space trimmed, then full case folding."""
    if s is None:
        return None
    return unicodedata.normalize("NFKC", s).strip().casefold()


def normal_form_udf():
    """``normal_form`` as an Arrow-batched pandas UDF.

    The function is built here, so it is shipped to Python workers by value and needs
    only the standard library and pandas there, not this package.
    """
    def normalize(values: pd.Series) -> pd.Series:
        import unicodedata as ud
        return values.map(lambda v: ud.normalize("NFKC", v).strip().casefold(), na_action="ignore")

    return F.pandas_udf(normalize, T.StringType())


def country_spellings(events: DataFrame) -> DataFrame:
    """Every country ``spelling`` with its ``messages`` and ``normal_form``.

    Messages are first counted per exact spelling (partial aggregation), so the
    Python normalisation runs once per distinct spelling, not once per message.
    """
    spellings = (events.groupBy(F.col("country").alias("spelling"))
                 .agg(F.count("country").cast("bigint").alias("messages"))
                 .filter(F.col("messages") > 0))
    # One row per distinct spelling; written once so the Python step runs once although
    # two branches (group counts and rows) read it.
    return materialize(spellings.withColumn("normal_form", normal_form_udf()(F.col("spelling"))))


def country_name_variants(events: DataFrame) -> DataFrame:
    """Country spellings whose normal form is shared with another spelling."""
    normed = country_spellings(events)
    shared = (normed.groupBy("normal_form").agg(F.count(F.lit(1)).alias("_spellings"))
              .filter(F.col("_spellings") >= 2))
    return normed.join(shared, "normal_form").select("spelling", "normal_form", "messages")


def country_misspellings(events: DataFrame) -> DataFrame:
    """Pairs of country names that one inserted, left out or replaced character turns into each other.

    Names are normal forms of spellings. Two such names share a string once each has lost at most
    one character, so an index of these strings proposes the pairs, and the edit distance confirms
    them. Returns the rarer ``name`` (on a tie, the later in code-point order), the ``likely_name``,
    and ``messages`` and ``likely_messages``.
    """
    names = materialize(country_spellings(events).groupBy("normal_form").agg(F.sum("messages").alias("n")))
    shorter = "transform(sequence(1, length(normal_form)), i -> concat(left(normal_form, i - 1), substr(normal_form, i + 1)))"
    index = names.withColumn("key", F.explode(F.expr(f"array_union(array(normal_form), if(normal_form = '', array(), {shorter}))")))
    other = index.select("key", F.col("normal_form").alias("likely"), F.col("n").alias("likely_n"))
    pairs = index.join(other, "key").where("(n < likely_n or (n = likely_n and normal_form > likely)) and levenshtein(normal_form, likely) = 1")
    return pairs.select(F.col("normal_form").alias("name"), F.col("likely").alias("likely_name"), F.col("n").alias("messages"), F.col("likely_n").alias("likely_messages")).distinct()


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: message count, offset range, missing offsets and time range."""
    agg = messages.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.min("kafka_timestamp").alias("first_time"),
        F.max("kafka_timestamp").alias("last_time"),
    )
    missing = F.col("last_offset") - F.col("first_offset") + F.lit(1) - F.col("messages")
    return agg.select("topic", "kafka_partition", "messages", "first_offset", "last_offset",
                      missing.alias("missing_offsets"), "first_time", "last_time")
