"""Which snapshot readers of a report saw at which time, and the sales that arrived meanwhile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmetrics.functions.money import round_cents
from salesmetrics.operators.joins import join_small
from salesmetrics.operators.kpis import exact_revenue
from salesmetrics.operators.running import with_earlier
from salesmetrics.operators.snapshots import live_versions
from salesmetrics.session import materialize
from salesmetrics.sources.snapshot_csv import validity_reason

DAY, MINUTE = 86_400_000_000, 60_000_000  # microseconds


def shown_versions(files: DataFrame) -> DataFrame:
    """When each committed live version was its deployment's newest, and what readers saw then.

    A version appears when its first file was written. It is shown until one with a greater
    batch id appears; a version that such a one preceded or joined was never shown. While an
    invalid version is the newest, readers see the valid demo file, else the best version until
    then ('cached'), else nothing ('unknown').

    Returns ``deployment, batch_id, shown_from, shown_until, data_mode, file_id``, the times in
    microseconds since 1970 and ``shown_until`` null for the newest version of all.
    """
    version = F.struct("batch_id", F.col("first_file_id").alias("file_id"))
    moments = live_versions(files).where("committed").groupBy("deployment", F.unix_micros("first_modified").alias("shown_from")).agg(
        F.max(version).alias("newest"),
        F.max_by("valid", "batch_id").alias("valid"),
        F.max(F.when(F.col("valid"), version)).alias("best"),
    )
    moments = materialize(moments.withColumns({"day": F.floor(F.col("shown_from") / DAY), "batch_id": F.col("newest.batch_id")}))
    history = with_earlier(moments, ["deployment"], "day", [F.col("shown_from")], highest=("max", "batch_id"), cached=("max", "best"))
    shown = history.where("highest is null or batch_id > highest")
    # The next appearance is the latest one before it when time runs backwards.
    turned = shown.withColumns({"back": -F.col("shown_from"), "day": -F.col("day")})
    turned = with_earlier(turned, ["deployment"], "day", [F.col("back")], until=("max", "back"))
    first_demo = F.min_by(F.when(validity_reason(F.col("size_bytes"), F.col("content")) == "ok", F.col("file_id")), "file_id")
    demos = files.where("source = 'demo'").groupBy("deployment").agg(first_demo.alias("demo_file"))
    cached = F.greatest("cached", "best")["file_id"]
    mode = F.when(F.col("valid"), "live").when(F.col("demo_file").isNotNull(), "demo").when(cached.isNotNull(), "cached").otherwise("unknown")
    file_id = F.when(F.col("valid"), F.col("newest.file_id")).otherwise(F.coalesce("demo_file", cached))
    return turned.join(demos, "deployment", "left").select("deployment", "batch_id", "shown_from", (-F.col("until")).alias("shown_until"), mode.alias("data_mode"), file_id.alias("file_id"))


def with_sales_between(periods: DataFrame, events: DataFrame) -> DataFrame:
    """Adds ``messages``, ``total_orders`` and ``total_revenue`` of the ``events`` in each period.

    A period runs from ``shown_from`` up to, but not including, ``shown_until`` (microseconds;
    null: without end). Periods may overlap in any number: each message is counted once, in a
    minute or the part of a minute that lies between two limits of periods. Sums over these
    parts up to each limit then give every period by subtraction.
    """
    limits = periods.select(F.col("shown_from").alias("limit")).union(periods.select("shown_until")).where("limit is not null").distinct()
    minutes = materialize(limits.groupBy(_minute("limit").alias("minute")).agg(F.sort_array(F.collect_list("limit")).alias("limits")))
    timed = events.select(F.unix_micros("kafka_timestamp").alias("time"), exact_revenue(events).alias("revenue"), F.col("order_id"))
    timed = join_small(timed.withColumn("minute", _minute("time")), minutes, "minute", "left")
    part = F.coalesce(F.size(F.filter("limits", lambda x: x <= F.col("time"))), F.lit(0))
    counted = timed.groupBy("minute", part.alias("part")).agg(
        F.count("*").alias("messages"), F.count("order_id").alias("orders"), F.count("revenue").alias("priced"), F.sum("revenue").cast("decimal(38,6)").alias("revenue"))
    starts = minutes.select("minute", F.posexplode("limits").alias("place", "limit")).select("minute", (F.col("place") + 1).alias("part"), "limit")
    parts = counted.join(starts, ["minute", "part"], "full").withColumn("day", F.floor(F.col("minute") / 1440))
    names = ("messages", "orders", "priced", "revenue")
    sums = materialize(with_earlier(parts, [], "day", [F.col("minute"), F.col("part")], **{f"{x}_before": ("sum", x) for x in names}))
    whole = counted.agg(*(F.coalesce(F.sum(x), F.lit(0)).alias(f"{x}_whole") for x in names))
    reached = lambda limit, mark: sums.where("limit is not null").select(F.col("limit").alias(limit), *(F.col(f"{x}_before").alias(f"{x}_{mark}") for x in names))
    joined = periods.join(reached("shown_from", "from"), "shown_from").join(reached("shown_until", "until"), "shown_until", "left").crossJoin(F.broadcast(whole))
    inside = {x: F.coalesce(f"{x}_until", f"{x}_whole") - F.col(f"{x}_from") for x in names}
    revenue = F.when(inside["priced"] > 0, round_cents(inside["revenue"]))
    return joined.select(*periods.columns, inside["messages"].alias("messages"), inside["orders"].alias("total_orders"), revenue.alias("total_revenue"))


def _minute(time: str) -> Column:
    return F.floor(F.col(time) / MINUTE)
