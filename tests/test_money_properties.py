"""Property test: the exact cent rounding of revenue and AOV against Python decimals."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmetrics.functions.money import ratio_cents, round_cents

sums = st.one_of(
    st.integers(min_value=-(10 ** 15), max_value=10 ** 15).map(lambda c: Decimal(c) / 10 ** 6),
    st.integers(min_value=-(10 ** 9), max_value=10 ** 9).map(lambda c: Decimal(c) / 100 + Decimal("0.005")),
)
counts = st.integers(min_value=0, max_value=10 ** 6)


def expected(r: Decimal, n: int):
    with localcontext() as ctx:
        ctx.prec = 80
        aov = None if n == 0 else float((r / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    return float(r.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)), aov


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(sums, counts), min_size=100, max_size=200))
def test_cents_match_decimal_arithmetic(spark, pairs):
    df = spark.createDataFrame([(str(r), n) for r, n in pairs], "r string, n bigint")
    r = F.col("r").cast("decimal(38,6)")
    got = df.select(round_cents(r).alias("rev"), ratio_cents(r, F.col("n")).alias("aov")).collect()
    for (rv, n), g in zip(pairs, got):
        assert (g.rev, g.aov) == expected(rv, n), (rv, n, g)


def test_average_of_very_large_revenue(spark):
    from pyspark.sql import functions as F
    from salesmetrics.functions.money import ratio_cents
    rows = spark.sql("select 180000000000000000.0 as r, 1L as n union all select 1800000000000000000000.0, 1L union all select 20101.00, 20001L union all select -0.015, 1L")
    assert sorted(x[0] for x in rows.select(ratio_cents(F.col("r"), F.col("n"))).collect()) == [-0.02, 1.0, 1.8e17, 1.8e21]
