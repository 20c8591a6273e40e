"""Report operators over a KPI table (one row per key with the three KPI columns).

All orderings are total: revenue descending with nulls last, ties broken by the key
ascending with null last, so ranks are distinct and reproducible.

Ranking is distributed (see :func:`rank_rows`); nothing here gathers the KPI table into
one task or onto the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.functions.text import count_text, money_text, whole_dollar_text
from salesmetrics.session import materialize

AOV_BUCKETS = ("avg_order_value", False)


def revenue_order(key: str = "country") -> list[Column]:
    """Revenue descending with nulls last, then the key ascending with null last."""
    return [F.desc_nulls_last("total_revenue"), F.asc_nulls_last(key)]


def aov_order(key: str = "country") -> list[Column]:
    """Average order value ascending with nulls last, then the key ascending with null last."""
    return [F.asc_nulls_last("avg_order_value"), F.asc_nulls_last(key)]


# Buckets per doubling of the value: rows within about 1 % of each other share one.
_BUCKETS_PER_OCTAVE = 64
_NULL_BUCKET = 1 << 40


def order_bucket(value: Column, descending: bool) -> Column:
    """A bucket number that never decreases along the order of ``value``.

    Log-scale buckets (``floor(64 * log2 |x|)``, mirrored for negatives, 0 for zero),
    negated for a descending order, nulls last. ``log2`` is monotone, so the bucket is a
    deterministic, order-preserving function of the value alone.
    """
    x = value.cast("double")
    mag = F.floor(F.log2(F.abs(x)) * F.lit(_BUCKETS_PER_OCTAVE)) + F.lit(1 << 20)
    b = F.when(x > 0, mag).when(x < 0, -mag).otherwise(F.lit(0))
    if descending:
        b = -b
    return F.when(x.isNull(), F.lit(_NULL_BUCKET)).otherwise(b).cast("bigint")


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank",
              bucket_by: tuple[str, bool] = ("total_revenue", True),
              materialize_input: bool = True) -> DataFrame:
    """Add a 1-based ``rank_col`` following the total ``order``, without a single-task sort.

    ``bucket_by`` names the numeric first column of ``order`` and whether it sorts
    descending. Rows are split into order-preserving buckets of that value
    (:func:`order_bucket`); a row's rank is its position within its bucket plus the
    rows of all earlier buckets. The per-bucket counts form a table bounded by the
    number of possible buckets (a few hundred thousand), so it is broadcast. Because
    buckets depend only on the row's own value, a recomputation after a lost executor
    gives the same ranks; ties on the first key share a bucket.

    The input is read by two branches (counts and positions); with
    ``materialize_input`` it is first checkpointed so an expensive input (an
    aggregation over all messages) is computed once. Pass False when the input is
    already persisted or cheap.
    """
    if materialize_input:
        df = materialize(df)
    col, desc = bucket_by
    bucketed = df.withColumn("_bucket", order_bucket(F.col(col), desc))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*order)
    ranked = (bucketed.withColumn("_pos", F.row_number().over(within))
              .join(F.broadcast(offsets), "_bucket", "inner"))
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_pos")).cast("bigint")) \
        .drop("_bucket", "_pos", "_offset")


def number_limited_rows(limited: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of a result already cut by ``limit(k)``: at most k rows, so one
    window over them is bounded by k, whatever the size of the table they came from."""
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def headline(kpis: DataFrame, key: str = "country") -> DataFrame:
    """Total revenue, total orders, overall AOV and top market, as one row.

    Totals come from the rounded per-key rows: revenue is their exact sum (0 when all
    are null), AOV the ratio of totals (0 without orders), never a mean of averages.
    No row when the KPI table is empty. One aggregation pass, partial per partition.
    """
    rev = F.col("total_revenue")
    # Smallest sort key wins: revenue present, highest revenue, key present, lowest key.
    leader_key = F.struct(rev.isNull(), -rev, F.col(key).isNull(), F.col(key))
    agg = kpis.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum(rev.try_cast("decimal(38,9)")), F.lit(0)).cast("double").alias("total_revenue"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.min_by(F.col(key), leader_key).alias("top_market"),
    )
    aov = F.when(F.col("total_orders") > 0, F.col("total_revenue") / F.col("total_orders")).otherwise(F.lit(0.0))
    return (agg.filter(F.col("_rows") > 0)
            .select("total_revenue", "total_orders", aov.alias("avg_order_value"), "top_market"))


def top_market(kpis: DataFrame, key: str = "country") -> DataFrame:
    """The single row first by revenue; a bounded top-1 (no full sort)."""
    return kpis.orderBy(*revenue_order(key)).limit(1).select(key, "total_revenue")


def revenue_ranking(kpis: DataFrame, key: str = "country") -> DataFrame:
    """Every row ranked by revenue, leader flagged, revenue as whole-dollar label."""
    ranked = rank_rows(kpis, revenue_order(key))
    return ranked.select(
        "rank", key, (F.col("rank") == 1).alias("is_top"),
        "total_revenue", "total_orders", "avg_order_value",
        whole_dollar_text(F.col("total_revenue")).alias("revenue_label"),
    )


def aov_ranking(kpis: DataFrame, key: str = "country") -> DataFrame:
    """Every row ranked by its stored AOV, lowest first."""
    ranked = rank_rows(kpis, aov_order(key), bucket_by=AOV_BUCKETS)
    return ranked.select("rank", key, "avg_order_value", "total_orders")


def with_order_share(kpis: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Add ``order_share_pct``: 100 x orders / all orders (null when all orders are 0).

    The total is a one-row aggregate cross-joined back (a broadcast of one row), or a
    per-group total joined on the grouping columns.
    """
    if partition_by:
        totals = kpis.groupBy(*partition_by).agg(F.sum("total_orders").alias("_all_orders"))
        joined = kpis.join(totals, partition_by, "inner")
    else:
        totals = kpis.agg(F.sum("total_orders").alias("_all_orders"))
        joined = kpis.crossJoin(F.broadcast(totals))
    share = F.try_divide(F.col("total_orders") * F.lit(100.0), F.nullif(F.col("_all_orders"), F.lit(0)))
    return joined.withColumn("order_share_pct", share.cast("double")).drop("_all_orders")


def market_share(kpis: DataFrame, key: str = "country") -> DataFrame:
    """Key, total orders and order share in percent."""
    return with_order_share(kpis).select(key, "total_orders", "order_share_pct")


def display_table(kpis: DataFrame, key: str = "country") -> DataFrame:
    """The KPI table as display text, ranked by revenue."""
    ranked = rank_rows(kpis, revenue_order(key))
    return ranked.select(
        "rank", key,
        money_text(F.col("total_revenue")).alias("total_revenue"),
        count_text(F.col("total_orders")).alias("total_orders"),
        money_text(F.col("avg_order_value")).alias("avg_order_value"),
    )


def report_series(kpis: DataFrame, key: str = "country") -> DataFrame:
    """Chart series (revenue, orders, aov) by key, with position and label text."""
    by_revenue = rank_rows(kpis, revenue_order(key), "_rev_rank")
    ranked = rank_rows(by_revenue, aov_order(key), "_aov_rank", bucket_by=AOV_BUCKETS, materialize_input=False)
    series = F.array(
        F.struct(F.lit("revenue").alias("series"), F.col("_rev_rank").alias("position"),
                 F.col("total_revenue").cast("double").alias("value"),
                 whole_dollar_text(F.col("total_revenue")).alias("label")),
        F.struct(F.lit("orders").alias("series"), F.col("_rev_rank").alias("position"),
                 F.col("total_orders").cast("double").alias("value"),
                 count_text(F.col("total_orders")).alias("label")),
        F.struct(F.lit("aov").alias("series"), F.col("_aov_rank").alias("position"),
                 F.col("avg_order_value").cast("double").alias("value"),
                 money_text(F.col("avg_order_value")).alias("label")),
    )
    return ranked.select(F.col(key), F.inline(series)).select("series", "position", key, "value", "label")


def top_k(kpis: DataFrame, k: int = 10, key: str = "country") -> DataFrame:
    """The k rows first by revenue, with their rank.

    A top-k is taken per partition and merged (``TakeOrderedAndProject``), so only k
    rows per partition move; the k survivors are then numbered.
    """
    top = kpis.orderBy(*revenue_order(key)).limit(k)
    return number_limited_rows(top, revenue_order(key)).select(
        "rank", key, "total_revenue", "total_orders", "avg_order_value")
