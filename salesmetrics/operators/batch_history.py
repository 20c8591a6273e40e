"""KPI tables as they stood after each committed batch of the streaming queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.operators.joins import BROADCAST_ROW_LIMIT
from salesmetrics.operators.kpis import KPI_COLUMNS, exact_revenue, finish_kpis, kpi_aggregates
from salesmetrics.session import materialize
from salesmetrics.sources.topic import parse_messages

_PARTITION = ["topic", "kafka_partition"]


def kpis_after_batches(checkpoints: DataFrame, messages: DataFrame) -> DataFrame:
    """Country KPIs of all messages below each committed batch's end offsets.

    The end offsets of all batches cut every topic partition into steps. Each message is
    parsed and summed once, in its step; running sums over the steps then give the state
    after any batch, so messages are never repeated per query or batch.
    """
    batches = (checkpoints.filter("committed").groupBy("query_name", "batch_id", *_PARTITION)
               .agg(F.max("end_offset").alias("end_offset")))
    ends = materialize(batches.groupBy(*_PARTITION).agg(F.sort_array(F.collect_set("end_offset")).alias("ends")))
    size = ends.agg(F.sum(F.size("ends"))).first()[0] or 0
    steps = F.broadcast(ends) if size <= BROADCAST_ROW_LIMIT else ends
    placed = (messages.join(steps, _PARTITION).filter(F.col("kafka_offset") < F.element_at("ends", -1))
              .withColumn("step", count_up_to(F.col("ends"), F.col("kafka_offset"))).select(*_PARTITION, "step", "value"))
    events = parse_messages(placed)
    sums = events.groupBy(*_PARTITION, "country", "step").agg(*kpi_aggregates(exact_revenue(events), F.col("order_id")))
    in_order = Window.partitionBy(*_PARTITION, "country").orderBy("step")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = sums.select(*_PARTITION, "country", "step", F.lead("step").over(in_order).alias("next_step"),
                          *[F.sum(c).over(so_far).alias(c) for c in ("_revenue_sum", "total_orders")])
    # A country's sums stand until the next step in which it has messages.
    last = F.coalesce(F.col("next_step"), F.size("ends")) - 1
    standing = running.join(ends, _PARTITION).withColumn("at", F.explode(F.sequence("step", last)))
    state = standing.withColumn("end_offset", F.get("ends", F.col("at"))).drop("ends")
    after = batches.join(state, [*_PARTITION, "end_offset"]).groupBy("query_name", "batch_id", "country").agg(
        F.sum("_revenue_sum").alias("_revenue_sum"), F.sum("total_orders").alias("total_orders"))
    return finish_kpis(after).select("query_name", "batch_id", "country", *KPI_COLUMNS)


def count_up_to(ordered: Column, value: Column) -> Column:
    """How many elements of an ascending array are at most ``value``, by binary search."""
    halves = F.array(*[F.lit(1 << bit) for bit in range(30, -1, -1)])

    def step(found: Column, half: Column) -> Column:
        fits = (half <= F.size(ordered) - found) & (F.get(ordered, found + half - 1) <= value)
        return F.when(fits, found + half).otherwise(found)

    return F.aggregate(F.filter(halves, lambda half: half <= F.size(ordered)), F.lit(0), step)
