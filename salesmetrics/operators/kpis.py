"""Grouped revenue, order and average-order-value KPIs.

Grouping is exact: keys are compared as they are (case, white space and Unicode form
matter) and null is a group of its own. Revenue is summed exactly in decimals and
rounded once to cents; ``total_orders`` counts non-null order ids, repeats included,
since ids are reused across producer runs and a repeated id is a different sale.

Skew: the aggregation is a partial (map-side) hash aggregate followed by one shuffle on
the keys, so a key holding a third of all events sends only one partial row per map
task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmetrics.functions.money import line_revenue, ratio_cents, round_cents

KPI_COLUMNS = ["total_revenue", "total_orders", "avg_order_value"]


def exact_revenue(df: DataFrame) -> Column:
    """Exact line revenue of ``df``: from ``price_exact`` and ``quantity`` when present."""
    if "price_exact" in df.columns:
        return line_revenue(F.col("price_exact"), F.col("quantity"))
    return F.col("revenue").try_cast("decimal(29,6)")


def kpi_aggregates(revenue: Column, order_id: Column) -> list[Column]:
    """The two running aggregates all KPIs derive from."""
    return [F.sum(revenue).alias("_revenue_sum"), F.count(order_id).alias("total_orders")]


def finish_kpis(df: DataFrame) -> DataFrame:
    """Turn ``_revenue_sum`` and ``total_orders`` into the three KPI columns."""
    return df.withColumns({
        "total_revenue": round_cents(F.col("_revenue_sum")),
        "avg_order_value": ratio_cents(F.col("_revenue_sum"), F.col("total_orders")),
    }).drop("_revenue_sum")


def kpis_by(events: DataFrame, keys: list[str] | str = "country") -> DataFrame:
    """Revenue, orders and AOV per exact key value of ``events``.

    ``events`` needs ``order_id`` and either ``price_exact`` with ``quantity`` (exact)
    or ``revenue``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    agg = events.groupBy(*keys).agg(*kpi_aggregates(exact_revenue(events), F.col("order_id")))
    return finish_kpis(agg).select(*keys, *KPI_COLUMNS)
