"""A lasting table of sales, loaded from a topic step by step.

Below its folder, ``sales`` holds the sales of every load, divided by event day,
``quarantine`` the messages that cannot be read, and ``loads`` what each finished load has
covered. A load that was cut short has no entry in ``loads``, so readers skip its files and
the next load reads its messages again. One job at a time may load a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.functions.eventtime import event_day
from salesmetrics.functions.parsing import EVENT_SCHEMA
from salesmetrics.operators.quality import dead_letters, with_message_checks
from salesmetrics.session import materialize
from salesmetrics.sources import files

_SALE = f"kafka_partition INT, value_sha256 BINARY, first_offset BIGINT, first_time TIMESTAMP, deliveries BIGINT, {EVENT_SCHEMA}, revenue DOUBLE"
_LETTER = "topic STRING, kafka_partition INT, kafka_offset BIGINT, kafka_timestamp TIMESTAMP, reason STRING, value_text STRING"
_LOAD = "load STRING, kafka_partition INT, next_offset BIGINT"


def load_sales(messages: DataFrame, folder: str) -> None:
    """Add the messages of one topic that no earlier load has covered.

    Messages with the same bytes in one partition are deliveries of one sale; they are
    counted before parsing, so a sale delivered often is parsed once.
    """
    spark, load = messages.sparkSession, uuid.uuid4().hex
    covered = _loads(spark, folder).groupBy("kafka_partition").agg(F.max("next_offset").alias("next_offset"))
    # One row per topic partition.
    ends = F.broadcast(materialize(covered))
    new = (messages.join(ends, "kafka_partition", "left")
           .filter(F.col("next_offset").isNull() | (F.col("kafka_offset") >= F.col("next_offset"))).drop("next_offset"))
    reach = materialize(new.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("next_offset")))
    if reach.isEmpty():
        return
    sales = with_message_checks(new.groupBy("kafka_partition", "value").agg(
        F.min("kafka_offset").alias("first_offset"), F.min_by("kafka_timestamp", "kafka_offset").alias("first_time"),
        F.count(F.lit(1)).alias("deliveries"))).filter(F.col("is_object") & F.col("utf8_ok"))
    rows = sales.withColumns({"value_sha256": F.unhex(F.sha2("value", 256)), "day": event_day(F.col("event_time")), "load": F.lit(load)})
    names = [field.split()[0] for field in _SALE.split(", ")]
    (rows.select(*names, "load", "day").hint("rebalance", F.col("day"))
     .write.mode("append").partitionBy("load", "day").parquet(f"{folder}/sales"))
    (dead_letters(new).withColumn("load", F.lit(load)).hint("rebalance")
     .write.mode("append").partitionBy("load").parquet(f"{folder}/quarantine"))
    reach.select(F.lit(load).alias("load"), "kafka_partition", "next_offset").coalesce(1).write.mode("append").parquet(f"{folder}/loads")


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sale, however many loads have met deliveries of it."""
    sales = _of_finished_loads(spark, folder, "sales", f"{_SALE}, load STRING, day DATE")
    same = ["order_id", "product_id", "country", "price", "quantity", "event_time", "revenue"]
    return (sales.groupBy("kafka_partition", "value_sha256", "day")
            .agg(F.min_by("first_time", "first_offset").alias("first_time"), F.min("first_offset").alias("first_offset"),
                 F.sum("deliveries").alias("deliveries"), *[F.any_value(c).alias(c) for c in same])
            .select("kafka_partition", "first_offset", "first_time", "deliveries", *same, "day"))


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every message that could not be read as a sale, with the reason."""
    return _of_finished_loads(spark, folder, "quarantine", f"{_LETTER}, load STRING").drop("load")


def _loads(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/loads"
    return spark.read.schema(_LOAD).parquet(path) if files.exists(spark, path) else spark.createDataFrame([], _LOAD)


def _of_finished_loads(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    path = f"{folder}/{name}"
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).join(_loads(spark, folder).select("load").distinct(), "load", "left_semi")
