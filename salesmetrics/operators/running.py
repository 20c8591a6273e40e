"""Running totals and maxima over long series, without a task that holds a whole series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How the value of earlier buckets (``a``) and of earlier rows of the same bucket (``b``) combine.
_TOTAL = F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
_MOST = F.max, F.greatest
_KINDS = {"sum": _TOTAL, "max": _MOST}


def with_earlier(rows: DataFrame, keys: list[str], bucket: str, order: list[Column], **values: tuple[str, str]) -> DataFrame:
    """Adds aggregates over the earlier rows of each series, the row itself left out.

    ``keys`` name the series and may be empty; they and ``bucket`` must not be null. Rows are in
    order of ``bucket``, then ``order``. Each of ``values`` is the new column's name with
    ``("sum" or "max", column)``; without earlier rows a sum is 0 and a maximum null. Windows see
    the rows of one bucket, or one row per bucket of a series, so choose buckets that bound both.
    """
    within = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(*keys, bucket).agg(*(_KINDS[kind][0](column).alias(f"_{name}") for name, (kind, column) in values.items()))
    before = buckets.select(*keys, bucket, *(_KINDS[kind][0](f"_{name}").over(across).alias(f"_{name}") for name, (kind, _) in values.items()))
    joined = rows.join(before, [*keys, bucket])
    combined = {name: _KINDS[kind][1](F.col(f"_{name}"), _KINDS[kind][0](column).over(within)) for name, (kind, column) in values.items()}
    return joined.withColumns(combined).drop(*(f"_{name}" for name in values))
