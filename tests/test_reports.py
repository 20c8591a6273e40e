"""Report operators on a fixed five-country KPI table (a shipped demo snapshot)."""

import pytest

from salesmetrics.operators import reports

# The demo snapshot's rows: country, total_revenue, total_orders, avg_order_value.
DEMO_ROWS = [
    ("Germany", 156260.66, 993, 157.36),
    ("USA", 159814.6, 1051, 152.06),
    ("UK", 166877.58, 1053, 158.48),
    ("Japan", 157409.61, 1004, 156.78),
    ("Australia", 163729.98, 1029, 159.12),
]
SCHEMA = "country string, total_revenue double, total_orders bigint, avg_order_value double"


@pytest.fixture()
def demo(spark):
    return spark.createDataFrame(DEMO_ROWS, SCHEMA)


def test_headline(demo):
    (h,) = reports.headline(demo).collect()
    assert h.total_revenue == pytest.approx(804092.43, abs=1e-9)
    assert h.total_orders == 5130
    assert round(h.avg_order_value, 2) == 156.74
    assert h.top_market == "UK"


def test_headline_empty(spark):
    assert reports.headline(spark.createDataFrame([], SCHEMA)).count() == 0


def test_headline_zero_orders(spark):
    df = spark.createDataFrame([("A", None, 0, None), ("B", None, 0, None)], SCHEMA)
    (h,) = reports.headline(df).collect()
    assert (h.total_revenue, h.total_orders, h.avg_order_value, h.top_market) == (0.0, 0, 0.0, "A")


def test_revenue_ranking(demo):
    rows = {r.country: r for r in reports.revenue_ranking(demo).collect()}
    assert {c: r.rank for c, r in rows.items()} == {"UK": 1, "Australia": 2, "USA": 3, "Japan": 4, "Germany": 5}
    assert [c for c, r in rows.items() if r.is_top] == ["UK"]
    assert {c: r.revenue_label for c, r in rows.items()} == {
        "Germany": "$156,261", "USA": "$159,815", "UK": "$166,878", "Japan": "$157,410", "Australia": "$163,730"}


def test_aov_ranking(demo):
    rows = {r.country: r.rank for r in reports.aov_ranking(demo).collect()}
    assert rows == {"USA": 1, "Japan": 2, "Germany": 3, "UK": 4, "Australia": 5}


def test_market_share_is_by_orders(demo):
    shares = {r.country: r.order_share_pct for r in reports.market_share(demo).collect()}
    assert shares["UK"] == pytest.approx(20.5263, abs=1e-4)
    assert shares["Germany"] == pytest.approx(19.3567, abs=1e-4)
    assert sum(shares.values()) == pytest.approx(100.0)


def test_market_share_zero_orders(spark):
    df = spark.createDataFrame([("A", 1.0, 0, None), ("B", 2.0, 0, None)], SCHEMA)
    assert {r.order_share_pct for r in reports.market_share(df).collect()} == {None}


def test_display_table(demo):
    rows = sorted(reports.display_table(demo).collect(), key=lambda r: r.rank)
    assert tuple(rows[0]) == (1, "UK", "$166,877.58", "1,053", "$158.48")


def test_display_negative_and_null(spark):
    df = spark.createDataFrame([("uk", -4.0, 1, -4.0), ("Japan", None, 0, None)], SCHEMA)
    rows = {r.country: tuple(r)[2:] for r in reports.display_table(df).collect()}
    assert rows == {"uk": ("$-4.00", "1", "$-4.00"), "Japan": (None, "0", None)}


def test_ties_broken_by_country_nulls_last(spark):
    df = spark.createDataFrame([("B", 5.0, 1, 5.0), ("A", 5.0, 1, 5.0), (None, 5.0, 1, 5.0), ("C", None, 1, None)],
                               SCHEMA)
    ranks = {r.country: r.rank for r in reports.revenue_ranking(df).collect()}
    assert ranks == {"A": 1, "B": 2, None: 3, "C": 4}
    assert [tuple(r) for r in reports.top_market(df).collect()] == [("A", 5.0)]


def test_top_k(demo):
    rows = sorted(reports.top_k(demo, 2).collect(), key=lambda r: r.rank)
    assert [(r.rank, r.country) for r in rows] == [(1, "UK"), (2, "Australia")]
    assert reports.top_k(demo, 10).count() == 5


def test_report_series(demo):
    rows = {(r.series, r.country): (r.position, r.label) for r in reports.report_series(demo).collect()}
    assert rows[("revenue", "UK")] == (1, "$166,878")
    assert rows[("orders", "UK")] == (1, "1,053")
    assert rows[("aov", "USA")] == (1, "$152.06")
    assert len(rows) == 15


def test_rank_rows_many_partitions(spark):
    # Ranks must be a permutation of 1..n in the requested order, whatever the partitioning.
    from pyspark.sql import functions as F
    value = ((F.col("id") * 7919) % 1000 - 500).cast("double") * F.lit(1.37)
    df = spark.range(5000).select(F.col("id").cast("string").alias("country"),
                                  F.when(F.col("id") % 97 == 0, None).otherwise(value).alias("total_revenue"))
    ranked = reports.rank_rows(df.repartition(13), reports.revenue_order()).collect()
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 5001))
    keys = [(r.total_revenue is None, -(r.total_revenue or 0), r.country) for r in got]
    assert keys == sorted(keys)
    aov = df.withColumnRenamed("total_revenue", "avg_order_value")
    got = sorted(reports.rank_rows(aov, reports.aov_order(), bucket_by=reports.AOV_BUCKETS).collect(),
                 key=lambda r: r["rank"])
    keys = [(r.avg_order_value is None, r.avg_order_value or 0, r.country) for r in got]
    assert keys == sorted(keys)


def test_display_rounding_rules(spark):
    from pyspark.sql import functions as F

    from salesmetrics.functions.text import count_text, money_text, money_text_half_up, whole_dollar_text

    df = spark.createDataFrame([(0.125, 100.5, 1234567), (2.675, 101.5, 0), (-0.125, -2.5, 5)],
                               "x double, y double, n bigint")
    rows = df.select(money_text(F.col("x")).alias("a"), money_text_half_up(F.col("x")).alias("b"),
                     whole_dollar_text(F.col("y")).alias("c"), count_text(F.col("n")).alias("d")).collect()
    # Exact binary ties go to even; 2.675 is just below the tie as a double.
    assert [r.a for r in rows] == ["$0.12", "$2.67", "$-0.12"]
    # Half away from zero on the decimal form.
    assert [r.b for r in rows] == ["$0.13", "$2.68", "$-0.13"]
    assert [r.c for r in rows] == ["$100", "$102", "$-2"]
    assert [r.d for r in rows] == ["1,234,567", "0", "5"]


def test_headline_text_uses_unrounded_aov(spark):
    from salesmetrics.functions.text import money_text
    from pyspark.sql import functions as F

    # Revenue 0.25 over 2 orders is exactly 0.125: shown as $0.12 (ties to even).
    kpis = spark.createDataFrame([("A", 0.25, 2, 0.13)], SCHEMA)
    (h,) = reports.headline(kpis).select(money_text(F.col("avg_order_value")).alias("t")).collect()
    assert h.t == "$0.12"
