import os

from salesmetrics.__main__ import main


def test_cli_writes_output(spark, sf0001, tmp_path):
    out = str(tmp_path / "kpis")
    assert main(["country_kpis", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("country").distinct().count()
    assert any(f.endswith(".parquet") for f in os.listdir(out))


def test_cli_runs_the_stream(spark, tmp_path, capsys):
    from pyspark.sql import functions as F
    from salesmetrics.operators.generate import generate_sales
    from salesmetrics.streaming.publish import encode_events

    # A topic archive built from generated sales, made up for the test.
    msgs = encode_events(generate_sales(spark.range(500))).select(
        F.lit("storefront.sales").alias("topic"), F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"), F.current_timestamp().alias("kafka_timestamp"),
        F.lit(0).alias("timestamp_type"), F.lit(None).cast("binary").alias("msg_key"),
        F.encode("value", "UTF-8").alias("value"))
    archive = str(tmp_path / "archive")
    msgs.repartition(2).write.parquet(archive)
    assert main(["stream", str(tmp_path / "run"), "--archive", archive]) == 0
    out = capsys.readouterr().out
    assert "Batch 1: KPI snapshot written" in out and "|country" in out
