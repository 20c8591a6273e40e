"""Sale messages: from a stored topic table, a topic archive folder or a Kafka topic.

All readers return the same columns as the stored ``sale_messages`` table:
``topic, kafka_partition, kafka_offset, kafka_timestamp, timestamp_type, msg_key, value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics import DEFAULT_TOPIC
from salesmetrics.sources import files as file_system
from salesmetrics.functions.parsing import decode_utf8, with_parsed_events
from salesmetrics.sources.tables import read_table

MESSAGE_COLUMNS = [
    "topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "timestamp_type", "msg_key", "value",
]
MESSAGE_SCHEMA = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, kafka_timestamp TIMESTAMP, "
    "timestamp_type INT, msg_key BINARY, value BINARY"
)


def read_messages(spark: SparkSession, folder: str, topic: str | None = DEFAULT_TOPIC,
                  columns: list[str] | None = None) -> DataFrame:
    """Stored topic messages, optionally of one topic (the filter reaches the scan)."""
    df = read_table(spark, folder, "sale_messages")
    if topic is not None:
        df = df.filter(F.col("topic") == F.lit(topic))
    return df.select(*(columns or MESSAGE_COLUMNS))


def from_kafka_frame(df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to the stored message columns."""
    return df.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("timestampType").alias("timestamp_type"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )


def read_topic_batch(spark: SparkSession, kafka_options: dict[str, str], topic: str = DEFAULT_TOPIC,
                     starting_offsets: str = "earliest", ending_offsets: str = "latest") -> DataFrame:
    """The messages of a Kafka topic between two offset specifications, as a batch
    DataFrame with the stored message columns; every batch job can run on it."""
    reader = (spark.read.format("kafka").option("subscribe", topic)
              .option("startingOffsets", starting_offsets).option("endingOffsets", ending_offsets))
    for k, v in kafka_options.items():
        reader = reader.option(k, v)
    return from_kafka_frame(reader.load())


def read_topic_stream(spark: SparkSession, *, topic: str = DEFAULT_TOPIC,
                      kafka_options: dict[str, str] | None = None,
                      archive_path: str | None = None,
                      max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic as a streaming DataFrame of messages, read from the earliest offset.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) the Kafka source is
    used; otherwise ``archive_path`` names a folder of Parquet message files with the
    stored message schema (a topic archive, nested folders included), replayed as a
    file stream in file modification order.
    """
    if kafka_options is not None:
        reader = (spark.readStream.format("kafka")
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "true"))
        for k, v in kafka_options.items():
            reader = reader.option(k, v)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return from_kafka_frame(reader.load())
    if archive_path is None:
        raise ValueError("either kafka_options or archive_path is required")
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(archive_path)
    return df.filter(F.col("topic") == F.lit(topic)).select(*MESSAGE_COLUMNS)


# Modification time given to the first archive file; later slices follow a second apart.
ARCHIVE_BASE_TIME_MS = 1_000_000_000_000


def archive_topic(messages: DataFrame, path: str, files: int) -> None:
    """Write messages as a topic archive: ``files`` Parquet files, each a slice of broker time.

    Messages are range-partitioned by broker time, so file ``part-0000k`` holds the k-th
    time slice of every partition (offsets rise with broker time within a partition),
    as successive fetches from a live topic would; each file is sorted by position.
    File modification times follow the slices, so a file stream replays the archive in
    broker-time order.
    """
    (messages.repartitionByRange(files, "kafka_timestamp")
     .sortWithinPartitions("topic", "kafka_partition", "kafka_offset")
     .write.mode("errorifexists").parquet(path))
    spark = messages.sparkSession
    parts = sorted(n for n in file_system.list_names(spark, path) if n.startswith("part-"))
    for i, name in enumerate(parts):
        file_system.set_modification_time(spark, f"{path.rstrip('/')}/{name}", ARCHIVE_BASE_TIME_MS + 1000 * i)


def parse_messages(messages: DataFrame, keep_object_flag: bool = False) -> DataFrame:
    """Decode and parse message values into sale events; one output row per message."""
    df = messages.withColumn("value_text", decode_utf8(F.col("value")))
    return with_parsed_events(df, "value_text", keep_object_flag=keep_object_flag)
