"""Bulk generation of sale events from an id column, batch or streaming.

Each field is a pure function of the row's sequence number ``i`` and a seed: a hash of
(i, seed, field name) picks a list member, a price in cents or a quantity. The output
therefore does not depend on partitioning, batch cuts or task retries, and any id
range can be generated in parallel (``spark.range``), or continuously from the
``rate`` streaming source.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default value domains of the sales simulator: product names and countries.
PRODUCTS = ["Laptop", "Smartphone", "Headphones", "Webcam", "Desk Lamp"]
COUNTRIES = ["USA", "UK", "Germany", "Japan", "Australia"]
# Order ids are ORD- followed by this base plus the sequence number.
ORDER_ID_BASE = 100000
# Unit price range in dollars, drawn uniformly in whole cents; quantity range.
PRICE_MIN_CENTS, PRICE_MAX_CENTS = 500, 12000
QUANTITY_MIN, QUANTITY_MAX = 1, 4


def _draw(i: Column, seed: int, field: str, n: int) -> Column:
    """A uniform draw from 0..n-1, fixed by (i, seed, field)."""
    return F.pmod(F.xxhash64(i, F.lit(seed), F.lit(field)), F.lit(n))


def _pick(i: Column, seed: int, field: str, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_draw(i, seed, field, len(values)) + 1).cast("int"))


def generate_sales(ids: DataFrame, id_col: str = "id", seed: int = 42,
                   start: datetime | str = "2026-03-01 00:00:00",
                   products: list[str] | None = None, countries: list[str] | None = None) -> DataFrame:
    """Six-field sale events for every row of ``ids``, keyed by its sequence number.

    ``event_time`` is ``start`` plus i seconds, as UTC text yyyy-MM-dd'T'HH:mm:ss.
    """
    i = F.col(id_col).cast("bigint")
    start_ts = F.lit(f"{start}Z" if isinstance(start, str) else start.isoformat(sep=" ") + "Z").cast("timestamp")
    event_ts = F.timestamp_seconds(F.unix_seconds(start_ts) + i)
    utc_text = F.date_format(F.to_utc_timestamp(event_ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss")
    cents = _draw(i, seed, "price", PRICE_MAX_CENTS - PRICE_MIN_CENTS + 1) + F.lit(PRICE_MIN_CENTS)
    return ids.select(
        F.format_string("ORD-%d", i + F.lit(ORDER_ID_BASE)).alias("order_id"),
        _pick(i, seed, "product", products or PRODUCTS).alias("product_id"),
        _pick(i, seed, "country", countries or COUNTRIES).alias("country"),
        (cents.cast("decimal(12,0)") / F.lit(100)).cast("double").alias("price"),
        (_draw(i, seed, "quantity", QUANTITY_MAX - QUANTITY_MIN + 1) + F.lit(QUANTITY_MIN)).cast("int").alias("quantity"),
        utc_text.alias("event_time"),
    )
