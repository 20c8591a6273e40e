"""Event-time windowed revenue in a stream, with a watermark that closes windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.operators.kpis import exact_revenue, finish_kpis, kpi_aggregates
from salesmetrics.functions.eventtime import event_timestamp


def windowed_revenue(events: DataFrame, window: str = "1 hour", watermark: str = "1 day",
                     key: str = "country", max_ahead: str = "1 hour") -> DataFrame:
    """Revenue, orders and AOV per key and event-time window.

    Events without a well-formed event time belong to no window and are left out here
    (the all-time KPIs still count them). Events later than the watermark behind the
    newest event time are dropped from their window, which lets the state of closed
    windows be released; emitted windows are final (append mode).

    When ``events`` carries the broker time (``kafka_timestamp``), an event time more
    than ``max_ahead`` after it is not trusted for windowing: one event from a wrong
    clock far in the future would otherwise move the watermark past every later event.
    """
    broker_time = ["kafka_timestamp"] if "kafka_timestamp" in events.columns else []
    sale = F.struct(key, "order_id", exact_revenue(events).alias("line"), event_timestamp(F.col("event_time")).alias("event_ts"), *broker_time)
    # Spark would move the filters below the parsing and parse each message once more per use; not past an inline.
    timed = events.select(F.inline(F.array(sale))).filter(F.col("event_ts").isNotNull())
    if broker_time:
        limit = F.col("kafka_timestamp") + F.expr(f"INTERVAL {max_ahead}")
        timed = timed.filter(F.col("event_ts") <= limit)
    agg = (timed.withWatermark("event_ts", watermark)
           .groupBy(F.window("event_ts", window).alias("w"), F.col(key))
           .agg(*kpi_aggregates(F.col("line"), F.col("order_id"))))
    out = finish_kpis(agg)
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key,
                      "total_revenue", "total_orders", "avg_order_value")


def start_windowed_stream(windowed: DataFrame, path: str, checkpoint_dir: str, available_now: bool = True):
    """Append closed windows to a Parquet folder."""
    writer = (windowed.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
