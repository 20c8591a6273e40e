"""Batch jobs that check stored topics, landing files and streaming progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics import DEFAULT_TOPIC
from salesmetrics.operators.fields import field_inventory
from salesmetrics.operators import landing, offsets, quality
from salesmetrics.operators.kpis import kpis_by
from salesmetrics.operators.producer_runs import producer_runs as runs_of_producers
from salesmetrics.plans.topic_kpis import PARSED_MESSAGES_SQL
from salesmetrics.session import new_work_dir
from salesmetrics.sources.tables import read_table
from salesmetrics.sources.topic import parse_messages, read_messages


def dead_letter_messages(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Copy unreadable messages of every topic to their own Parquet folder and return it.

    This is a side output: the KPI jobs still count these messages in the null-country
    group.
    """
    out = output_dir or new_work_dir(spark, "dead-letters")
    msgs = read_messages(spark, tables_dir, topic=None)
    # Dead letters are a small share of every scan task's messages: rebalance them so
    # adaptive execution writes a few well-sized files instead of one tiny file per task.
    quality.dead_letters(msgs).hint("rebalance").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def event_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message counts per topic and fault category, every category listed."""
    return quality.fault_report(read_messages(spark, tables_dir, topic=None, columns=["topic", "value"]))


def duplicate_order_ids(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Order ids found in two or more messages of the topic, with distinct payload counts."""
    events = parse_messages(read_messages(spark, tables_dir, topic, ["value"]))
    return quality.duplicate_order_ids(events)


def country_name_variants(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Country spellings that differ only in case, outer white space or Unicode form."""
    events = parse_messages(read_messages(spark, tables_dir, topic, ["value"]))
    return quality.country_name_variants(events)


def country_misspellings(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Country names one letter apart, such as Germny and Germany, with how often each occurs."""
    return quality.country_misspellings(parse_messages(read_messages(spark, tables_dir, topic, ["value"])))


def message_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields and types that the messages of each topic carry, undeclared and nested ones included."""
    return field_inventory(read_messages(spark, tables_dir, None, ["topic", "kafka_partition", "kafka_offset", "value"]))


def producer_runs(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Where producers restarted and numbered their orders anew, with the orders and revenue of each run."""
    columns = ["kafka_partition", "kafka_offset", "kafka_timestamp", "value"]
    return runs_of_producers(parse_messages(read_messages(spark, tables_dir, topic, columns)))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: count, offset range, missing offsets and broker-time range."""
    cols = ["topic", "kafka_partition", "kafka_offset", "kafka_timestamp"]
    return quality.offset_gaps(read_messages(spark, tables_dir, topic=None, columns=cols))


def checkpoint_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per streaming query and partition: committed progress against the topic end."""
    cps = read_table(spark, tables_dir, "stream_checkpoints")
    msgs = read_messages(spark, tables_dir, topic=None, columns=["topic", "kafka_partition", "kafka_offset"])
    return offsets.checkpoint_lag(cps, msgs)


def kpis_since_checkpoint(spark: SparkSession, tables_dir: str, query_name: str | None = None) -> DataFrame:
    """Country KPIs of the messages ``query_name`` has not yet committed.

    When ``query_name`` is not given, the first query of the offset log (by name) is used.
    """
    cps = read_table(spark, tables_dir, "stream_checkpoints")
    if query_name is None:
        first = cps.agg(F.min("query_name")).first()[0]
        query_name = first
    cps = cps.filter(F.col("query_name") == F.lit(query_name))
    offs = offsets.committed_offsets(cps)
    msgs = read_messages(spark, tables_dir, topic=None,
                         columns=["topic", "kafka_partition", "kafka_offset", "value"])
    # Literal bounds reach the scan, which then skips the history that is committed everywhere.
    low, topics = offs.agg(F.min(F.coalesce("committed_offset", F.lit(0))), F.collect_set("topic")).first()
    msgs = msgs.filter(F.col("topic").isin(topics) & (F.col("kafka_offset") >= F.lit(low or 0)))
    pending = offsets.pending_messages(msgs, offs)
    return kpis_by(parse_messages(pending), "country")


def landing_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: lines, blank and unparseable lines, and the earlier file it repeats."""
    return landing.landing_file_report(read_table(spark, tables_dir, "landing_lines"))


# --- reference SQL (DuckDB, tables registered as views under their names) -----------

OFFSET_GAP_REPORT_SQL = """
SELECT topic, kafka_partition, count(*) AS messages, min(kafka_offset) AS first_offset,
       max(kafka_offset) AS last_offset, max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing_offsets,
       min(kafka_timestamp) AS first_time, max(kafka_timestamp) AS last_time
FROM sale_messages GROUP BY topic, kafka_partition
"""

PRODUCER_RUNS_SQL = "WITH " + PARSED_MESSAGES_SQL + r"""
, orders AS (
  SELECT *, CAST(substr(order_id, 5) AS BIGINT) AS number FROM sales
  WHERE topic = 'storefront.sales' AND regexp_full_match(order_id, 'ORD-[0-9]{1,18}')
  QUALIFY row_number() OVER (PARTITION BY kafka_partition, value ORDER BY kafka_offset) = 1),
neighbours AS (
  SELECT *, lag(number) OVER place AS previous, lead(number) OVER place AS following
  FROM orders WINDOW place AS (PARTITION BY kafka_partition ORDER BY kafka_offset)),
runs AS (
  SELECT *, 1 + count(*) FILTER (number <= previous AND (following IS NULL OR following <= previous))
                OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS run
  FROM neighbours)
SELECT kafka_partition, run, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       arg_min(kafka_timestamp, kafka_offset) AS first_time, count(*) AS orders,
       CAST(round(sum(revenue_exact), 2) AS DOUBLE) AS total_revenue
FROM runs GROUP BY kafka_partition, run
"""

_COMMITTED_OFFSETS_SQL = """
last_batch AS (
  SELECT query_name, max(batch_id) AS last_committed_batch FROM stream_checkpoints WHERE committed GROUP BY query_name),
positions AS (SELECT DISTINCT query_name, topic, kafka_partition FROM stream_checkpoints),
committed_offsets AS (
  SELECT p.query_name, p.topic, p.kafka_partition, l.last_committed_batch, c.end_offset AS committed_offset
  FROM positions p
  LEFT JOIN last_batch l ON l.query_name = p.query_name
  LEFT JOIN stream_checkpoints c ON c.query_name = p.query_name AND c.topic = p.topic
       AND c.kafka_partition = p.kafka_partition AND c.batch_id = l.last_committed_batch)
"""

CHECKPOINT_LAG_SQL = "WITH " + _COMMITTED_OFFSETS_SQL + """
SELECT o.query_name, o.topic, o.kafka_partition, o.last_committed_batch, o.committed_offset,
       (SELECT max(kafka_offset) + 1 FROM sale_messages m
         WHERE m.topic = o.topic AND m.kafka_partition = o.kafka_partition) AS end_of_topic,
       (SELECT count(*) FROM sale_messages m
         WHERE m.topic = o.topic AND m.kafka_partition = o.kafka_partition
           AND (o.committed_offset IS NULL OR m.kafka_offset >= o.committed_offset)) AS pending_messages
FROM committed_offsets o
"""

DUPLICATE_ORDER_IDS_SQL = "WITH " + PARSED_MESSAGES_SQL + """
SELECT order_id, count(*) AS messages, count(DISTINCT value) AS distinct_payloads
FROM sales WHERE topic = 'storefront.sales' AND order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2
"""

EVENT_QUALITY_REPORT_SQL = "WITH " + PARSED_MESSAGES_SQL + """,
flags AS (
  SELECT topic,
         value IS NULL AS null_value,
         value IS NOT NULL AND NOT is_object AS unparseable,
         is_object AND order_id IS NULL AS null_order_id,
         is_object AND product_id IS NULL AS null_product_id,
         is_object AND country IS NULL AS null_country,
         is_object AND price_exact IS NULL AS null_price,
         is_object AND quantity IS NULL AS null_quantity,
         is_object AND event_time IS NULL AS null_event_time,
         is_object AND coalesce(quantity < 0, false) AS negative_quantity
  FROM sales),
sums AS (
  SELECT topic,
         count(*) FILTER (WHERE null_value) AS null_value,
         count(*) FILTER (WHERE unparseable) AS unparseable,
         count(*) FILTER (WHERE null_order_id) AS null_order_id,
         count(*) FILTER (WHERE null_product_id) AS null_product_id,
         count(*) FILTER (WHERE null_country) AS null_country,
         count(*) FILTER (WHERE null_price) AS null_price,
         count(*) FILTER (WHERE null_quantity) AS null_quantity,
         count(*) FILTER (WHERE null_event_time) AS null_event_time,
         count(*) FILTER (WHERE negative_quantity) AS negative_quantity,
         count(*) FILTER (WHERE NOT (null_value OR unparseable OR null_order_id OR null_product_id OR null_country
                                     OR null_price OR null_quantity OR null_event_time OR negative_quantity)) AS clean
  FROM flags GROUP BY topic)
SELECT topic, category, CAST(messages AS BIGINT) AS messages
FROM sums UNPIVOT (messages FOR category IN (null_value, unparseable, null_order_id, null_product_id, null_country,
                                             null_price, null_quantity, null_event_time, negative_quantity, clean))
"""

KPIS_SINCE_CHECKPOINT_SQL = "WITH " + PARSED_MESSAGES_SQL + ", " + _COMMITTED_OFFSETS_SQL + """,
chosen AS (SELECT * FROM committed_offsets WHERE query_name = (SELECT min(query_name) FROM stream_checkpoints)),
pending AS (
  SELECT s.* FROM sales s JOIN chosen c ON s.topic = c.topic AND s.kafka_partition = c.kafka_partition
  WHERE c.committed_offset IS NULL OR s.kafka_offset >= c.committed_offset)
SELECT country,
       CAST(round(r, 2) AS DOUBLE) AS total_revenue,
       n AS total_orders,
       CAST(sign(r) * ((2 * CAST(abs(r) * 1000000 AS HUGEINT) + 10000 * n) // nullif(20000 * n, 0)) AS DOUBLE) / 100
         AS avg_order_value
FROM (SELECT country, sum(revenue_exact) AS r, count(order_id) AS n FROM pending GROUP BY country)
"""
