
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from model import decode, kpis, parse_event
from salesmetrics.operators import kpis as kpi_ops
from salesmetrics.operators import reports
from salesmetrics.plans import topic_kpis as jobs
from salesmetrics.sources.topic import parse_messages

TOPIC = "storefront.sales"

# Edge-case sale messages, made up for the test.
EDGE_LINES = [
    '{"order_id":"A","product_id":"Webcam","country":"UK","price":10.0,"quantity":2,"event_time":"2024-01-01T00:00:00"}',
    '{"order_id":"B","country":"USA","price":1.0,"quantity":1}',
    '{"order_id":"C","country":"UK","quantity":1}',
    '{"order_id":null,"country":"Japan","price":7.5,"quantity":2}',
    '{"order_id":"A","product_id":"Webcam","country":"UK","price":10.0,"quantity":2,"event_time":"2024-01-01T00:00:00"}',
    '{"country":"UK","price":5.0,"quantity":1}',
    '{"order_id":"D","country":"Germany","price":9.99,"quantity":"2"}',
    'not json',
    '{"order_id":"E","country":"USA","price":1.01,"quantity":1,"event_time":"1999-01-01T00:00:00"}',
    '{"order_id":"F","country":"Australia","price":45,"quantity":1,"coupon":"X"}',
    '{"order_id":"G","price":3.0,"quantity":1}',
    '{"order_id":"H","country":"uk","price":4.0,"quantity":-1}',
]
EDGE_EXPECTED = {
    "Australia": (45.0, 1, 45.0),
    "UK": (45.0, 3, 15.0),
    "Japan": (15.0, 0, None),
    None: (3.0, 1, 3.0),
    "USA": (2.01, 2, 1.01),
    "uk": (-4.0, 1, -4.0),
    "Germany": (None, 1, None),
}


def messages_frame(spark, lines):
    rows = [(TOPIC, 0, i, None if s is None else s.encode("utf-8")) for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, value binary")


def as_dict(df, key="country"):
    return {r[key]: (r.total_revenue, r.total_orders, r.avg_order_value) for r in df.collect()}


def test_edge_events(spark):
    events = parse_messages(messages_frame(spark, EDGE_LINES))
    assert as_dict(kpi_ops.kpis_by(events)) == EDGE_EXPECTED


def test_edge_headline(spark):
    events = parse_messages(messages_frame(spark, EDGE_LINES))
    h = reports.headline(kpi_ops.kpis_by(events)).collect()
    assert len(h) == 1
    assert h[0].total_revenue == pytest.approx(106.01)
    assert h[0].total_orders == 9
    assert h[0].top_market == "Australia"


def test_aov_rounds_once(spark):
    # 20101.00 over 20001 orders is 1.00499..., which must round to 1.00, not 1.01.
    lines = ['{"order_id":"X","country":"C","price":20101.0,"quantity":1}']
    lines += ['{"order_id":"X","country":"C","price":0,"quantity":1}'] * 20000
    out = as_dict(kpi_ops.kpis_by(parse_messages(messages_frame(spark, lines))))
    assert out == {"C": (20101.0, 20001, 1.0)}


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_country_kpis_match_model(spark, scale):
    folder = data_dir(scale)
    t = pq.read_table(f"{folder}/sale_messages.parquet", columns=["topic", "value"]).to_pylist()
    events = [parse_event(decode(r["value"])) for r in t if r["topic"] == TOPIC]
    expected = kpis(events)
    got = as_dict(jobs.country_kpis(spark, folder))
    assert set(got) == set(expected)
    for k, (rev, n, aov) in expected.items():
        g = got[k]
        assert g[1] == n, k
        assert (g[0] is None and rev is None) or g[0] == rev, (k, g, rev)
        assert (g[2] is None and aov is None) or g[2] == aov, (k, g, aov)


def test_parse_matches_model(spark):
    folder = data_dir("odd")
    t = pq.read_table(f"{folder}/sale_messages.parquet",
                      columns=["topic", "kafka_partition", "kafka_offset", "value"]).to_pylist()
    model = {(r["kafka_partition"], r["kafka_offset"], i): parse_event(decode(r["value"]))
             for i, r in enumerate(t) if r["topic"] == TOPIC}
    got = jobs.parse_sale_events(spark, folder).collect()
    assert len(got) == len(model)
    by_pos = {}
    for (p, o, _), e in model.items():
        by_pos.setdefault((p, o), []).append(e)
    for r in got:
        cands = by_pos[(r.kafka_partition, r.kafka_offset)]
        ok = False
        for e in cands:
            same = all(getattr(r, f) == e[f] for f in ("order_id", "product_id", "country", "quantity", "event_time"))
            same = same and ((r.price is None and e["price"] is None) or r.price == e["price"])
            rev = None if e["revenue"] is None else float(e["revenue"])
            same = same and ((r.revenue is None and rev is None) or r.revenue == rev)
            ok = ok or same
        assert ok, (r, cands)


def test_total_orders_law(spark):
    folder = data_dir("odd")
    kp = jobs.country_kpis(spark, folder)
    total = kp.agg(F.sum("total_orders")).first()[0]
    ids = jobs.parse_sale_events(spark, folder).filter(F.col("order_id").isNotNull()).count()
    assert total == ids


def test_partitioning_changes_nothing(spark):
    folder = data_dir("odd")
    a = as_dict(jobs.country_kpis(spark, folder))
    msgs = spark.read.parquet(f"{folder}/sale_messages.parquet").filter(F.col("topic") == TOPIC)
    b = as_dict(kpi_ops.kpis_by(parse_messages(msgs.repartition(37, "kafka_offset").sortWithinPartitions(F.rand(3)))))
    assert a == b


def test_as_of_after_last_time_equals_all(spark):
    folder = data_dir("odd")
    assert as_dict(jobs.kpis_as_of_time(spark, folder, as_of="2030-01-01 00:00:00")) == \
        as_dict(jobs.country_kpis(spark, folder))


def test_as_of_and_since_split_the_orders(spark):
    folder = data_dir("odd")
    t = "2026-04-01 12:00:00"
    before = as_dict(jobs.kpis_as_of_time(spark, folder, as_of=t))
    after = as_dict(jobs.kpis_since_time(spark, folder, start=t))
    total = as_dict(jobs.country_kpis(spark, folder))
    for c, (_, n, _) in total.items():
        assert before.get(c, (None, 0, None))[1] + after.get(c, (None, 0, None))[1] == n
    assert jobs.kpis_since_time(spark, folder, start="2030-01-01 00:00:00").count() == 0


def test_country_product_orders_sum_to_country(spark):
    folder = data_dir("odd")
    per_pair = jobs.country_product_kpis(spark, folder).groupBy("country").agg(F.sum("total_orders").alias("n"))
    assert {r.country: r.n for r in per_pair.collect()} == \
        {c: v[1] for c, v in as_dict(jobs.country_kpis(spark, folder)).items()}


def test_shares_sum_to_hundred_and_one_leader(spark):
    folder = data_dir("odd")
    shares = [r.order_share_pct for r in jobs.market_share(spark, folder).collect()]
    assert abs(sum(shares) - 100.0) < 1e-9
    ranking = jobs.revenue_ranking(spark, folder).collect()
    assert sum(r.is_top for r in ranking) == 1
    assert sorted(r["rank"] for r in ranking) == list(range(1, len(ranking) + 1))


def test_event_day_rules(spark):
    from datetime import date

    from salesmetrics.functions.eventtime import event_day

    # Event times made up for the test.
    cases = [("2026-03-01T23:59:59", date(2026, 3, 1)), ("1999-01-01T00:00:00", date(1999, 1, 1)),
             ("2026-02-30T00:00:00", None), ("2026-03-01T00:00:00Z", None), ("2026/03/01T00:00:00", None),
             ("2026-03-01T24:00:00", None), ("", None), (None, None), ("2026-03-01 00:00:00", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r.d for r in df.select(event_day(F.col("t")).alias("d")).collect()]
    assert got == [d for _, d in cases]
