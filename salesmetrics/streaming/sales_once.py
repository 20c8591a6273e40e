"""Country KPIs of a stream that count a redelivered message once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.operators.kpis import exact_revenue
from salesmetrics.streaming.batch_tables import BatchTables, newest_batch

MESSAGE = ["kafka_partition", "digest"]
SUMS = ("revenue", "orders", "repeats")
DAY = 86_400_000_000


def deliveries(events: DataFrame) -> DataFrame:
    """What counting needs of parsed messages with ``value``, position and ``is_object``.

    Messages that can't be read as a sale never are repeats and have no ``digest``.
    """
    digest = F.when(F.col("is_object"), F.unhex(F.sha2("value", 256)))
    return events.select("kafka_partition", digest.alias("digest"), "kafka_offset", F.unix_micros("kafka_timestamp").alias("time"),
                         "country", exact_revenue(events).cast("decimal(38,6)").alias("price"), "order_id")


class SalesOnce:
    """``foreachBatch`` handler that writes the totals per country below ``root`` after every batch.

    A message is a repeat if a counted one of its partition with a lower offset has the same bytes
    and came at most ``days`` away. When messages were counted is remembered below ``memory``. Both
    tables build on those of the batch before, so a batch that runs again counts nothing twice.
    """

    def __init__(self, root: str, memory: str, days: int = 7):
        self.memory = memory
        self._count = BatchTables(memory, lambda batch, n: counted_sales(batch, newest_batch(batch.sparkSession, memory, n), days))
        self._add = BatchTables(root, lambda batch, n: running_totals(batch, newest_batch(batch.sparkSession, root, n)))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._count(batch, batch_id)
        counted = newest_batch(batch.sparkSession, self.memory, batch_id + 1).where("repeats is not null")
        self._add(running_totals(counted, None), batch_id)


def counted_sales(batch: DataFrame, before: DataFrame | None, days: int) -> DataFrame:
    """Revenue, orders and repeats of every distinct message of a batch, and the ``times`` at which it was counted.

    ``before`` is this table of the batch before. Its messages stay, without figures, until their
    partition is ``days`` past them, and one more for messages that are out of order in time.
    """
    limit, none = days * DAY, F.array().cast("array<long>")
    came = F.sort_array(F.collect_list(F.struct("kafka_offset", "time")))["time"]
    rows = batch.where("digest is not null").groupBy(MESSAGE).agg(came.alias("came"), F.first(F.struct("country", "price", "order_id")).alias("sale"))
    if before is None:
        rows = rows.withColumn("known", none)
    else:
        rows = rows.join(before.where("size(times) > 0").select(*MESSAGE, F.col("times").alias("known")), MESSAGE, "full")
    known = F.coalesce("known", none)
    counts = lambda times, time: ~F.exists(times, lambda x: F.abs(time - x) <= limit)
    times = F.aggregate(F.coalesce("came", none), known, lambda times, time: F.when(counts(times, time), F.array_append(times, time)).otherwise(times))
    rows = rows.withColumn("times", times).withColumn("counted", F.when(F.col("came").isNotNull(), F.size("times") - F.size(known)).cast("long"))
    newest = F.broadcast(batch.groupBy("kafka_partition").agg(F.max("time").alias("newest")))
    kept = F.filter("times", lambda x: F.col("newest").isNull() | (x >= F.col("newest") - limit - DAY))
    orders = F.when(F.col("sale.order_id").isNotNull(), F.col("counted")).otherwise(0)
    once = rows.join(newest, "kafka_partition", "left").select(*MESSAGE, kept.alias("times"), "sale.country", (F.col("sale.price") * F.col("counted")).cast("decimal(38,6)").alias("revenue"),
                                                               orders.alias("orders"), (F.size("came") - F.col("counted")).alias("repeats"))
    unreadable = batch.where("digest is null").groupBy("country").agg(F.sum("price").cast("decimal(38,6)").alias("revenue"), F.count("order_id").alias("orders"), F.lit(0).cast("long").alias("repeats"))
    return once.unionByName(unreadable, allowMissingColumns=True)


def running_totals(now: DataFrame, before: DataFrame | None) -> DataFrame:
    """The totals per country of ``now`` and of the table ``before``, if there is one."""
    now = now.select("country", *SUMS)
    rows = now if before is None else now.unionByName(before)
    return rows.groupBy("country").agg(*(F.sum(x).cast(now.schema[x].dataType).alias(x) for x in SUMS)).coalesce(1)
