"""Batch jobs that keep or rebuild what streaming queries only hold for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmetrics import DEFAULT_TOPIC
from salesmetrics.operators.batch_history import kpis_after_batches
from salesmetrics.plans.topic_kpis import DAILY_SALES_SQL, PARSED_MESSAGES_SQL
from salesmetrics.session import new_work_dir
from salesmetrics.sources.sales_history import load_sales, read_sales
from salesmetrics.sources.tables import read_table
from salesmetrics.sources.topic import read_messages


def sales_history_table(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                        table_dir: str | None = None) -> DataFrame:
    """Load a topic into a lasting table with each sale once, and return the table.

    Run again with the same ``table_dir``, it adds only messages that have arrived since.
    Without one, a new table is made below the checkpoint folder.
    """
    table_dir = table_dir or new_work_dir(spark, "sales-history")
    load_sales(read_messages(spark, tables_dir, topic), table_dir)
    return read_sales(spark, table_dir)


def rebuild_batch_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country KPIs that every streaming query had published after each committed batch."""
    messages = read_messages(spark, tables_dir, None, ["topic", "kafka_partition", "kafka_offset", "value"])
    return kpis_after_batches(read_table(spark, tables_dir, "stream_checkpoints"), messages)


# --- reference SQL (DuckDB, tables registered as views under their names) -----------

SALES_HISTORY_TABLE_SQL = DAILY_SALES_SQL + """
SELECT kafka_partition, min(kafka_offset) AS first_offset, arg_min(kafka_timestamp, kafka_offset) AS first_time,
       count(*) AS deliveries, any_value(order_id) AS order_id, any_value(product_id) AS product_id,
       any_value(country) AS country, CAST(any_value(price_exact) AS DOUBLE) AS price, any_value(quantity) AS quantity,
       any_value(event_time) AS event_time, CAST(any_value(revenue_exact) AS DOUBLE) AS revenue, any_value(day) AS day
FROM topic_sales WHERE is_object GROUP BY kafka_partition, value
"""

REBUILD_BATCH_KPIS_SQL = "WITH " + PARSED_MESSAGES_SQL + """
SELECT query_name, batch_id, country, CAST(round(r, 2) AS DOUBLE) AS total_revenue, n AS total_orders,
       CAST(sign(r) * ((2 * CAST(abs(r) * 1000000 AS HUGEINT) + 10000 * n) // nullif(20000 * n, 0)) AS DOUBLE) / 100
         AS avg_order_value
FROM (SELECT query_name, batch_id, country, sum(revenue_exact) AS r, count(order_id) AS n
      FROM stream_checkpoints c JOIN sales s
        ON c.topic = s.topic AND c.kafka_partition = s.kafka_partition AND s.kafka_offset < c.end_offset
      WHERE committed GROUP BY ALL)
"""
