from collections import Counter

from pyspark.sql import functions as F

from salesmetrics.operators.generate import COUNTRIES, PRODUCTS, generate_sales
from salesmetrics.operators.kpis import kpis_by
from salesmetrics.functions.parsing import with_typed_revenue


def test_domains_and_sequence(spark):
    rows = generate_sales(spark.range(20000)).collect()
    assert [r.order_id for r in rows[:3]] == ["ORD-100000", "ORD-100001", "ORD-100002"]
    assert {r.product_id for r in rows} == set(PRODUCTS)
    assert {r.country for r in rows} == set(COUNTRIES)
    assert all(5.0 <= r.price <= 120.0 and round(r.price, 2) == r.price for r in rows)
    assert {r.quantity for r in rows} == {1, 2, 3, 4}
    assert rows[0].event_time == "2026-03-01T00:00:00" and rows[61].event_time == "2026-03-01T00:01:01"
    shares = Counter(r.country for r in rows)
    assert all(abs(n / 20000 - 0.2) < 0.02 for n in shares.values())


def test_partitioning_changes_nothing(spark):
    a = {tuple(r) for r in generate_sales(spark.range(0, 5000, 1, 1)).collect()}
    b = {tuple(r) for r in generate_sales(spark.range(0, 5000, 1, 17)).collect()}
    assert a == b and len(a) == 5000


def test_generated_kpis_tend_to_expected_aov(spark):
    sales = with_typed_revenue(generate_sales(spark.range(200000)))
    total = kpis_by(sales.withColumn("all", F.lit(1)), "all").first()
    assert abs(total.avg_order_value - 62.5 * 2.5) < 2.0
