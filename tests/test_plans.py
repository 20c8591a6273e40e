"""Physical plan shape of the core jobs."""

import contextlib
import io

from conftest import data_dir
from salesmetrics.plans import topic_kpis


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_country_kpis_one_shuffle_and_pushdown(spark):
    text = formatted_plan(topic_kpis.country_kpis(spark, data_dir("sf0.01")))
    assert text.count("hashpartitioning(") == 1
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,storefront.sales)]" in text
    assert "ReadSchema: struct<topic:string,value:binary>" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "partial_sum" in text
    assert text.count("from_json(") == 1


def test_as_of_time_filter_reaches_scan(spark):
    text = formatted_plan(topic_kpis.kpis_as_of_time(spark, data_dir("sf0.01")))
    assert "LessThanOrEqual(kafka_timestamp" in text


def test_headline_single_pass_over_kpis(spark):
    text = formatted_plan(topic_kpis.headline_kpis(spark, data_dir("sf0.01")))
    assert "Window" not in text and "Sort " not in text


def test_messages_are_parsed_once_below_aggregates(spark, sf0001):
    from salesmetrics.plans import topic_health, topic_kpis
    for job in (topic_kpis.returns_by_country, topic_kpis.approx_line_revenue_quantiles, topic_health.duplicate_order_ids):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1, job.__name__


def test_pending_messages_bound_the_scan(spark, sf0001):
    from salesmetrics.plans import topic_health
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = topic_health.kpis_since_checkpoint(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(kafka_offset" in plan
