"""Batch jobs over the stored sale messages of a topic: KPIs and the reports built on them.

Every job takes ``(spark, tables_dir, ...)``: the folder holding the stored tables,
then job parameters with defaults. Every message of the topic counts: tombstones,
unparseable payloads and redeliveries included; nothing is filtered or deduplicated.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmetrics import DEFAULT_TOPIC
from salesmetrics.functions.eventtime import event_day
from salesmetrics.functions.money import line_revenue as exact_line_revenue
from salesmetrics.functions.money import round_cents
from salesmetrics.functions.parsing import with_typed_revenue
from salesmetrics.functions.text import count_text, money_text
from salesmetrics.operators import reports
from salesmetrics.operators.kpis import kpis_by
from salesmetrics.sources.tables import read_table
from salesmetrics.sources.topic import parse_messages, read_messages

# Parsing needs only the value; KPIs only four parsed fields.
_VALUE_ONLY = ["value"]


def parsed_topic(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                 columns: list[str] | None = None) -> DataFrame:
    """The topic's messages parsed into sale events (only the needed columns are read)."""
    return parse_messages(read_messages(spark, tables_dir, topic, columns or _VALUE_ONLY))


def parse_sale_events(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every message of the topic as a typed sale event with line revenue, keyed by position."""
    df = parsed_topic(spark, tables_dir, topic, ["topic", "kafka_partition", "kafka_offset", "value"])
    return df.select("topic", "kafka_partition", "kafka_offset", "order_id", "product_id", "country",
                     "price", "quantity", "event_time", "revenue")


def line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line revenue for every row of the typed sale export; rows pass through unchanged."""
    events = read_table(spark, tables_dir, "sale_events",
                        ["order_id", "product_id", "country", "price", "quantity", "event_time"])
    return with_typed_revenue(events).drop("price_exact")


def country_kpis(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Revenue, orders and AOV per exact country value over every message of the topic."""
    return kpis_by(parsed_topic(spark, tables_dir, topic), "country")


def product_kpis(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Revenue, orders and AOV per exact product name."""
    return kpis_by(parsed_topic(spark, tables_dir, topic), "product_id")


def country_product_kpis(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Revenue, orders and AOV per exact (country, product) pair."""
    return kpis_by(parsed_topic(spark, tables_dir, topic), ["country", "product_id"])


def daily_revenue_trend(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Revenue, orders and AOV per event day (UTC); bad or missing event times form a null day."""
    events = parsed_topic(spark, tables_dir, topic).withColumn("day", event_day(F.col("event_time")))
    return kpis_by(events, "day")


def top_products_by_country(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                            k: int = 5) -> DataFrame:
    """The k highest-revenue products of every country, ranked within the country.

    Ranking runs on the aggregated (country, product) table, partitioned by country, so
    a task holds at most one country's product rows, never its messages.
    """
    kp = country_product_kpis(spark, tables_dir, topic)
    order = Window.partitionBy("country").orderBy(*reports.revenue_order("product_id"))
    ranked = kp.withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= k)
    return ranked.select("country", "rank", "product_id", "total_revenue", "total_orders", "avg_order_value")


def returns_by_country(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Sales and returns (negative quantities) per country: line counts, gross and
    returned revenue, and the share of priced lines that are returns.

    Only lines with a revenue count; revenue sums are exact and rounded once to cents.
    """
    events = parsed_topic(spark, tables_dir, topic)
    rev = exact_line_revenue(F.col("price_exact"), F.col("quantity"))
    priced = F.col("revenue").isNotNull()
    is_return = priced & (F.col("quantity") < 0)
    agg = events.groupBy("country").agg(
        F.sum(F.when(priced & (F.col("quantity") > 0), 1).otherwise(0)).cast("bigint").alias("sale_lines"),
        F.sum(F.when(is_return, 1).otherwise(0)).cast("bigint").alias("return_lines"),
        F.count("revenue").alias("_lines"),
        F.sum(F.when(F.col("quantity") > 0, rev)).alias("_gross"),
        F.sum(F.when(is_return, -rev)).alias("_returned"),
    ).filter(F.col("_lines") > 0)  # a filter on parsed fields would parse every message again
    rate = F.try_divide(F.col("return_lines") * F.lit(100.0), F.col("_lines"))
    return agg.select("country", "sale_lines", "return_lines",
                      round_cents(F.col("_gross")).alias("gross_revenue"),
                      round_cents(F.col("_returned")).alias("returned_revenue"),
                      rate.cast("double").alias("return_rate_pct"))


def approx_distinct_orders_by_country(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                                      relative_error: float = 0.01) -> DataFrame:
    """Exact order count beside a HyperLogLog++ estimate of distinct order ids per country."""
    events = parsed_topic(spark, tables_dir, topic)
    return events.groupBy("country").agg(
        F.count("order_id").alias("total_orders"),
        F.approx_count_distinct("order_id", relative_error).cast("bigint").alias("distinct_orders_est"),
    )


def approx_line_revenue_quantiles(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line revenue per country.

    ``percentile_approx`` keeps a mergeable quantile summary per group (partial
    aggregation), returning actual values within a rank error of about 1/accuracy.
    """
    events = parsed_topic(spark, tables_dir, topic)
    return events.groupBy("country").agg(
        F.count("revenue").alias("lines"),
        F.percentile_approx("revenue", 0.5, accuracy).alias("revenue_p50"),
        F.percentile_approx("revenue", 0.9, accuracy).alias("revenue_p90"),
    ).filter(F.col("lines") > 0)


def _kpis_in_time(spark, tables_dir, topic, condition) -> DataFrame:
    msgs = read_messages(spark, tables_dir, topic, ["kafka_timestamp", "value"]).filter(condition)
    return kpis_by(parse_messages(msgs), "country")


def kpis_as_of_time(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                    as_of: datetime | str = "2026-04-15 00:00:00") -> DataFrame:
    """Country KPIs over messages with broker time at or before ``as_of`` (UTC).

    Event time plays no part; the filter on broker time reaches the Parquet scan.
    """
    return _kpis_in_time(spark, tables_dir, topic, F.col("kafka_timestamp") <= utc_literal(as_of))


def kpis_since_time(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                    start: datetime | str = "2026-04-15 00:00:00") -> DataFrame:
    """Country KPIs of messages with broker time strictly after ``start`` (UTC).

    This is what a query started at ``start`` on a fresh checkpoint from the latest
    offsets shows: earlier messages are skipped, so totals reset.
    """
    return _kpis_in_time(spark, tables_dir, topic, F.col("kafka_timestamp") > utc_literal(start))


def utc_literal(t: datetime | str):
    """A UTC time as a timestamp literal, independent of the session time zone."""
    if isinstance(t, datetime):
        if t.tzinfo is not None:
            t = t.astimezone(timezone.utc).replace(tzinfo=None)
        t = t.isoformat(sep=" ")
    return F.lit(f"{t}Z").cast("timestamp")


# --- reports derived from the country KPI table -------------------------------------

def headline_kpis(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Total revenue, total orders, overall AOV and top market from the country KPIs."""
    return reports.headline(country_kpis(spark, tables_dir, topic))


def product_headline_kpis(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Total revenue, total orders, overall AOV and top product from the product KPIs."""
    head = reports.headline(product_kpis(spark, tables_dir, topic), key="product_id")
    return head.withColumnRenamed("top_market", "top_product")


def top_market(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The country with the highest total revenue, and that revenue."""
    return reports.top_market(country_kpis(spark, tables_dir, topic))


def revenue_ranking(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every country ranked by revenue, leader flagged, with a whole-dollar label."""
    return reports.revenue_ranking(country_kpis(spark, tables_dir, topic))


def aov_ranking(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every country ranked by its stored average order value, lowest first."""
    return reports.aov_ranking(country_kpis(spark, tables_dir, topic))


def market_share(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each country's share of all orders, in percent."""
    return reports.market_share(country_kpis(spark, tables_dir, topic))


def kpi_display_table(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The country KPI table as display text, ranked by revenue."""
    return reports.display_table(country_kpis(spark, tables_dir, topic))


def country_report_series(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The revenue, orders and AOV chart series with positions and labels."""
    return reports.report_series(country_kpis(spark, tables_dir, topic))


def top_k_markets(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, k: int = 10) -> DataFrame:
    """The k highest-revenue countries with their rank."""
    return reports.top_k(country_kpis(spark, tables_dir, topic), k)


def headline_display_text(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Headline cards as text: revenue, orders, AOV (rounded for display only), top market."""
    h = headline_kpis(spark, tables_dir, topic)
    return h.select(
        money_text(F.col("total_revenue")).alias("revenue_text"),
        count_text(F.col("total_orders")).alias("orders_text"),
        money_text(F.col("avg_order_value")).alias("aov_text"),
        "top_market",
    )


# --- reference SQL (DuckDB, tables registered as views under their names) -----------
# Used by the tests as an independent statement of what each job returns.

PARSED_MESSAGES_SQL = r"""
parsed_messages AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_timestamp, value,
         CASE WHEN json_type(obj, '$.order_id') = 'VARCHAR' THEN json_extract_string(obj, '$.order_id') END AS order_id,
         CASE WHEN json_type(obj, '$.product_id') = 'VARCHAR' THEN json_extract_string(obj, '$.product_id') END AS product_id,
         CASE WHEN json_type(obj, '$.country') = 'VARCHAR' THEN json_extract_string(obj, '$.country') END AS country,
         CASE WHEN json_type(obj, '$.event_time') = 'VARCHAR' THEN json_extract_string(obj, '$.event_time') END AS event_time,
         CASE WHEN json_type(obj, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(obj, '$.price') AS DOUBLE) END AS price_raw,
         CASE WHEN json_type(obj, '$.quantity') IN ('BIGINT', 'UBIGINT')
               AND CAST(json_extract(obj, '$.quantity') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract(obj, '$.quantity') AS INTEGER) END AS quantity,
         obj IS NOT NULL AS is_object
  FROM (
    SELECT *, CASE WHEN fixed IS NOT NULL AND json_valid(fixed) AND json_type(CAST(fixed AS JSON)) = 'OBJECT'
                   THEN CAST(fixed AS JSON) END AS obj
    FROM (
      SELECT *, regexp_replace(try(decode(value)), ':\s*(NaN|-?Infinity)(\s*[,}])', ':null\2', 'g') AS fixed
      FROM sale_messages
    )
  )
),
sale_lines AS (
  SELECT *,
         CASE WHEN price_raw IS NOT NULL AND NOT isnan(price_raw) AND abs(price_raw) < 1e12
              THEN CAST(price_raw AS DECIMAL(18,6)) END AS price_exact
  FROM parsed_messages
),
sales AS (
  SELECT *, price_exact * quantity AS revenue_exact FROM sale_lines
)
"""


def _kpi_select(key: str, source: str) -> str:
    return f"""
SELECT {key},
       CAST(round(r, 2) AS DOUBLE) AS total_revenue,
       n AS total_orders,
       CAST(sign(r) * ((2 * CAST(abs(r) * 1000000 AS HUGEINT) + 10000 * n) // nullif(20000 * n, 0)) AS DOUBLE) / 100
         AS avg_order_value
FROM (SELECT {key}, sum(revenue_exact) AS r, count(order_id) AS n FROM {source} GROUP BY ALL)
"""


COUNTRY_KPIS_SQL = ("WITH " + PARSED_MESSAGES_SQL + ", topic_sales AS (SELECT * FROM sales WHERE topic = 'storefront.sales')"
                    + _kpi_select("country", "topic_sales"))
PRODUCT_KPIS_SQL = ("WITH " + PARSED_MESSAGES_SQL + ", topic_sales AS (SELECT * FROM sales WHERE topic = 'storefront.sales')"
                    + _kpi_select("product_id", "topic_sales"))
COUNTRY_PRODUCT_KPIS_SQL = ("WITH " + PARSED_MESSAGES_SQL
                            + ", topic_sales AS (SELECT * FROM sales WHERE topic = 'storefront.sales')"
                            + _kpi_select("country, product_id", "topic_sales"))
DAILY_SALES_SQL = "WITH " + PARSED_MESSAGES_SQL + r""", topic_sales AS (
  SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                  AND try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
                 THEN CAST(substr(event_time, 1, 10) AS DATE) END AS day
  FROM sales WHERE topic = 'storefront.sales')"""
DAILY_REVENUE_TREND_SQL = DAILY_SALES_SQL + _kpi_select("day", "topic_sales")
KPIS_AS_OF_TIME_SQL = ("WITH " + PARSED_MESSAGES_SQL + """, topic_sales AS (
  SELECT * FROM sales WHERE topic = 'storefront.sales'
    AND kafka_timestamp <= TIMESTAMPTZ '2026-04-15 00:00:00+00')""" + _kpi_select("country", "topic_sales"))
KPIS_SINCE_TIME_SQL = ("WITH " + PARSED_MESSAGES_SQL + """, topic_sales AS (
  SELECT * FROM sales WHERE topic = 'storefront.sales'
    AND kafka_timestamp > TIMESTAMPTZ '2026-04-15 00:00:00+00')""" + _kpi_select("country", "topic_sales"))

PARSE_SALE_EVENTS_SQL = "WITH " + PARSED_MESSAGES_SQL + """
SELECT topic, kafka_partition, kafka_offset, order_id, product_id, country,
       CAST(price_exact AS DOUBLE) AS price, quantity, event_time, CAST(revenue_exact AS DOUBLE) AS revenue
FROM sales WHERE topic = 'storefront.sales'
"""

LINE_REVENUE_SQL = """
SELECT order_id, product_id, country, price, quantity, event_time,
       CAST(CASE WHEN price IS NOT NULL AND NOT isnan(price) AND abs(price) < 1e12
                 THEN CAST(price AS DECIMAL(18,6)) END * quantity AS DOUBLE) AS revenue
FROM sale_events
"""

_COUNTRY_KPIS_CTE = "WITH " + PARSED_MESSAGES_SQL + (
    ", topic_sales AS (SELECT * FROM sales WHERE topic = 'storefront.sales'), country_kpis AS ("
    + _kpi_select("country", "topic_sales") + ")")

_REVENUE_ORDER = "total_revenue DESC NULLS LAST, country ASC NULLS LAST"

HEADLINE_KPIS_SQL = _COUNTRY_KPIS_CTE + f"""
SELECT CAST(coalesce(sum(CAST(total_revenue AS DECIMAL(38,9))), 0) AS DOUBLE) AS total_revenue,
       CAST(coalesce(sum(total_orders), 0) AS BIGINT) AS total_orders,
       CASE WHEN coalesce(sum(total_orders), 0) > 0
            THEN CAST(coalesce(sum(CAST(total_revenue AS DECIMAL(38,9))), 0) AS DOUBLE) / sum(total_orders)
            ELSE 0 END AS avg_order_value,
       (SELECT country FROM country_kpis ORDER BY {_REVENUE_ORDER} LIMIT 1) AS top_market
FROM country_kpis
HAVING count(*) > 0
"""

PRODUCT_HEADLINE_KPIS_SQL = (HEADLINE_KPIS_SQL.replace("country_kpis", "product_kpis").replace("top_market", "top_product")
                             .replace("SELECT country,", "SELECT product_id,").replace("SELECT country FROM", "SELECT product_id FROM")
                             .replace("country ASC", "product_id ASC"))

TOP_MARKET_SQL = _COUNTRY_KPIS_CTE + f"""
SELECT country, total_revenue FROM country_kpis ORDER BY {_REVENUE_ORDER} LIMIT 1
"""

REVENUE_RANKING_SQL = _COUNTRY_KPIS_CTE + f"""
SELECT row_number() OVER (ORDER BY {_REVENUE_ORDER}) AS rank, country,
       row_number() OVER (ORDER BY {_REVENUE_ORDER}) = 1 AS is_top,
       total_revenue, total_orders, avg_order_value,
       '$' || format('{{:,.0f}}', total_revenue) AS revenue_label
FROM country_kpis
"""

AOV_RANKING_SQL = _COUNTRY_KPIS_CTE + """
SELECT row_number() OVER (ORDER BY avg_order_value ASC NULLS LAST, country ASC NULLS LAST) AS rank,
       country, avg_order_value, total_orders
FROM country_kpis
"""

MARKET_SHARE_SQL = _COUNTRY_KPIS_CTE + """
SELECT country, total_orders,
       100.0 * total_orders / nullif(sum(total_orders) OVER (), 0) AS order_share_pct
FROM country_kpis
"""

KPI_DISPLAY_TABLE_SQL = _COUNTRY_KPIS_CTE + f"""
SELECT row_number() OVER (ORDER BY {_REVENUE_ORDER}) AS rank, country,
       '$' || format('{{:,.2f}}', total_revenue) AS total_revenue,
       format('{{:,}}', total_orders) AS total_orders,
       '$' || format('{{:,.2f}}', avg_order_value) AS avg_order_value
FROM country_kpis
"""

COUNTRY_REPORT_SERIES_SQL = _COUNTRY_KPIS_CTE + f""", ranked AS (
  SELECT *, row_number() OVER (ORDER BY {_REVENUE_ORDER}) AS rev_rank,
            row_number() OVER (ORDER BY avg_order_value ASC NULLS LAST, country ASC NULLS LAST) AS aov_rank
  FROM country_kpis)
SELECT 'revenue' AS series, rev_rank AS position, country, total_revenue AS value,
       '$' || format('{{:,.0f}}', total_revenue) AS label FROM ranked
UNION ALL
SELECT 'orders', rev_rank, country, CAST(total_orders AS DOUBLE), format('{{:,}}', total_orders) FROM ranked
UNION ALL
SELECT 'aov', aov_rank, country, avg_order_value, '$' || format('{{:,.2f}}', avg_order_value) FROM ranked
"""

TOP_K_MARKETS_SQL = _COUNTRY_KPIS_CTE + f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY {_REVENUE_ORDER}) AS rank, country, total_revenue, total_orders,
         avg_order_value
  FROM country_kpis) WHERE rank <= 10
"""

TOP_PRODUCTS_BY_COUNTRY_SQL = ("WITH " + PARSED_MESSAGES_SQL
                               + ", topic_sales AS (SELECT * FROM sales WHERE topic = 'storefront.sales'), cp AS ("
                               + _kpi_select("country, product_id", "topic_sales") + """)
SELECT country, rank, product_id, total_revenue, total_orders, avg_order_value FROM (
  SELECT *, row_number() OVER (PARTITION BY country
                               ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS LAST) AS rank
  FROM cp) WHERE rank <= 5
""")

RETURNS_BY_COUNTRY_SQL = "WITH " + PARSED_MESSAGES_SQL + """
SELECT country,
       CAST(count(*) FILTER (WHERE quantity > 0) AS BIGINT) AS sale_lines,
       CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS return_lines,
       CAST(round(sum(revenue_exact) FILTER (WHERE quantity > 0), 2) AS DOUBLE) AS gross_revenue,
       CAST(round(sum(-revenue_exact) FILTER (WHERE quantity < 0), 2) AS DOUBLE) AS returned_revenue,
       100.0 * count(*) FILTER (WHERE quantity < 0) / count(*) AS return_rate_pct
FROM sales
WHERE topic = 'storefront.sales' AND revenue_exact IS NOT NULL
GROUP BY country
"""
