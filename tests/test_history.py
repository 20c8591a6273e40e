from pyspark.sql import functions as F

from salesmetrics.operators.batch_history import count_up_to
from salesmetrics.sources import sales_history
from salesmetrics.sources.topic import MESSAGE_SCHEMA


def message(partition, offset, value):
    return "t", partition, offset, None, 0, None, value


def test_later_loads_add_only_new_messages_and_count_late_deliveries(spark, tmp_path):
    # Messages made up for this test.
    sale, other = b'{"order_id":"a","event_time":"2026-03-01T10:00:00"}', b'{"order_id":"a"}'
    first = [message(0, 5, sale), message(0, 7, sale), message(1, 5, sale), message(0, 8, None), message(0, 9, b"[1]"), message(0, 10, b"\xff")]
    later = [*first, message(0, 11, sale), message(1, 6, other), message(2, 0, other)]
    folder = f"{tmp_path}/history"
    sales = lambda: sorted((r.kafka_partition, r.first_offset, r.deliveries, str(r.day)) for r in sales_history.read_sales(spark, folder).collect())
    load = lambda rows: sales_history.load_sales(spark.createDataFrame(rows, MESSAGE_SCHEMA), folder)
    load([])
    assert sales() == []
    for _ in range(2):
        load(first)
        assert sales() == [(0, 5, 2, "2026-03-01"), (1, 5, 1, "2026-03-01")]
        assert sales_history.read_quarantine(spark, folder).count() == 3
    load(later)
    assert sales() == [(0, 5, 3, "2026-03-01"), (1, 5, 1, "2026-03-01"), (1, 6, 1, "None"), (2, 0, 1, "None")]


def test_files_of_an_unfinished_load_are_skipped(spark, tmp_path):
    folder = f"{tmp_path}/history"
    sales_history.load_sales(spark.createDataFrame([message(0, 1, b"{}")], MESSAGE_SCHEMA), folder)
    stray = spark.read.parquet(f"{folder}/sales").withColumns({"load": F.lit("unfinished"), "day": F.lit("2026-03-01")})
    stray.write.mode("append").partitionBy("load", "day").parquet(f"{folder}/sales")
    assert [r.deliveries for r in sales_history.read_sales(spark, folder).collect()] == [1]


def test_binary_search_counts_elements_up_to_a_value(spark):
    ordered = [2, 3, 5, 7, 11, 13, 17]
    for size in range(len(ordered) + 1):
        rows = spark.range(20).select("id", count_up_to(F.lit(ordered[:size]).cast("array<long>"), F.col("id")).alias("n"))
        assert all(r.n == sum(x <= r.id for x in ordered[:size]) for r in rows.collect())
