"""Batch jobs that publish the typed sale export as JSON messages, and prove the round trip."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.functions.parsing import EVENT_FIELDS, decode_utf8, with_parsed_events
from salesmetrics.session import new_work_dir
from salesmetrics.sources.tables import read_table
from salesmetrics.streaming import publish

REPLAY_TOPIC = "storefront.sales.replay"


def publish_sales_events(spark: SparkSession, tables_dir: str, topic: str = REPLAY_TOPIC,
                         folder: str | None = None, kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Publish every row of the sale export, repeats included, as one unkeyed JSON message."""
    events = read_table(spark, tables_dir, "sale_events", list(EVENT_FIELDS))
    target = folder if (folder or kafka_options) else os.path.join(new_work_dir(spark, "published"), topic)
    return publish.publish_events(events, topic, folder=None if kafka_options else target,
                                  kafka_options=kafka_options)


def events_json_roundtrip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Encode the export as JSON messages, write them to a folder, read the folder back as
    message values and parse them. Strings survive exactly; prices come back rounded to
    6 decimals, with non-finite prices as null."""
    target = folder or os.path.join(new_work_dir(spark, "roundtrip"), "messages")
    events = read_table(spark, tables_dir, "sale_events", list(EVENT_FIELDS))
    publish.publish_events(events, REPLAY_TOPIC, folder=target)
    values = spark.read.option("lineSep", "\n").text(target)
    parsed = with_parsed_events(values.select(decode_utf8(F.col("value").cast("binary")).alias("value_text")),
                                "value_text", price_limit=False)
    return parsed.select(*EVENT_FIELDS)
