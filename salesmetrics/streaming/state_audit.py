"""Compares the running totals in a KPI stream's checkpoint with the snapshot it published last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.functions.money import round_cents


def stored_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``country``, ``revenue`` and ``orders`` as of the last committed batch, read from the stream's state."""
    state = spark.read.format("statestore").load(checkpoint)
    revenue = F.when(~F.col("value.isEmpty"), round_cents(F.col("value.sum")))
    return state.select("key.country", revenue.alias("revenue"), F.col("value.count").alias("orders"))


def compare_with_snapshot(totals: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One row per country of either side, with both sides' figures and whether they agree.

    A country that one side lacks, or that the snapshot lists more than once, does not agree.
    Returns ``country, state_revenue, state_orders, snapshot_revenue, snapshot_orders, agrees``.
    """
    shown = snapshot.groupBy(F.col("country").alias("shown")).agg(
        F.max("total_revenue").alias("snapshot_revenue"), F.max("total_orders").alias("snapshot_orders"), F.count("*").alias("rows"))
    both = totals.withColumn("stored", F.lit(True)).join(shown, F.col("country").eqNullSafe(F.col("shown")), "full")
    same = F.col("revenue").eqNullSafe(F.col("snapshot_revenue")) & F.col("orders").eqNullSafe(F.col("snapshot_orders"))
    return both.select(
        F.coalesce("country", "shown").alias("country"), F.col("revenue").alias("state_revenue"), F.col("orders").alias("state_orders"),
        "snapshot_revenue", "snapshot_orders", (F.coalesce(F.col("stored") & (F.col("rows") == 1), F.lit(False)) & same).alias("agrees"))
