"""Runs of producers that number their orders anew after every restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.functions.money import round_cents
from salesmetrics.operators.kpis import exact_revenue
from salesmetrics.operators.running import with_earlier
from salesmetrics.session import materialize

ORDER_NUMBER = r"\AORD-([0-9]{1,18})\z"


def producer_runs(events: DataFrame, slice_offsets: int = 1_000_000) -> DataFrame:
    """Where each partition's order numbers start again, so that reused order ids can be told apart.

    Orders are messages with an order id of ``ORD-`` and a number; a redelivered message counts
    where it first arrived. A run ends before an order whose number, and that of the order after
    it, don't exceed the number just before: a single late order starts no run.

    Returns ``kafka_partition, run`` (from 1), ``first_offset, last_offset, first_time, orders,
    total_revenue``. Long partitions are cut into slices of ``slice_offsets`` offsets, each
    looked through by a task of its own that knows the orders next to its slice.
    """
    number = F.regexp_extract("order_id", ORDER_NUMBER, 1)
    numbered = events.where(number != "").select(
        "kafka_partition", "kafka_offset", "kafka_timestamp", F.sha2("value", 256).alias("digest"), number.cast("long").alias("number"), exact_revenue(events).alias("revenue"))
    # Equal values hold the same number and revenue.
    orders = numbered.groupBy("kafka_partition", "digest", "number", "revenue").agg(
        F.min_by("kafka_timestamp", "kafka_offset").alias("time"), F.min("kafka_offset").alias("offset"))
    orders = materialize(orders.drop("digest").withColumn("slice", F.floor(F.col("offset") / slice_offsets)))

    along = Window.partitionBy("kafka_partition").orderBy("slice")
    edges = orders.groupBy("kafka_partition", "slice").agg(F.min_by("number", "offset").alias("first"), F.max_by("number", "offset").alias("last"))
    edges = edges.select("kafka_partition", "slice", F.lag("last").over(along).alias("before"), F.lead("first").over(along).alias("after"))
    within = Window.partitionBy("kafka_partition", "slice").orderBy("offset")
    previous, following = F.coalesce(F.lag("number").over(within), "before"), F.coalesce(F.lead("number").over(within), "after")
    restart = (F.col("number") <= previous) & F.coalesce(following <= previous, F.lit(True))
    marked = orders.join(edges, ["kafka_partition", "slice"]).withColumn("restart", F.coalesce(restart, F.lit(False)).cast("int"))

    parts = marked.withColumn("part", F.sum("restart").over(within)).groupBy("kafka_partition", "slice", "part").agg(
        F.max("restart").alias("restart"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min_by("time", "offset").alias("first_time"), F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    parts = with_earlier(materialize(parts), ["kafka_partition"], "slice", [F.col("part")], restarts=("sum", "restart"))
    return parts.groupBy("kafka_partition", (1 + F.col("restarts") + F.col("restart")).alias("run")).agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.min_by("first_time", "first_offset").alias("first_time"),
        F.sum("orders").alias("orders"), round_cents(F.sum("revenue")).alias("total_revenue"))
