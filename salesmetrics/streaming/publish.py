"""Publishing sale events as unkeyed UTF-8 JSON messages, to a topic or a folder.

Each message carries exactly the six event fields; a null field is written as JSON
null, strings are kept exactly (JSON escaping only), and non-finite prices become
strings that read back as null. A folder target is written with Spark's file commit
protocol (exactly once, also across stream restarts); a Kafka target is at least once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.functions.parsing import EVENT_FIELDS

MESSAGE_OUT_SCHEMA = "topic string, msg_key binary, value string"


def encode_events(events: DataFrame) -> DataFrame:
    """One JSON text ``value`` per row, with the six event fields in a fixed order."""
    value = F.to_json(F.struct(*[F.col(f) for f in EVENT_FIELDS]), {"ignoreNullFields": "false"})
    return events.select(value.alias("value"))


def publish_events(events: DataFrame, topic: str, folder: str | None = None,
                   kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Write one message per row to a Kafka topic or a folder; return what was written.

    The write is one Spark job; it finishes only after every message is flushed.
    """
    encoded = encode_events(events)
    if kafka_options is not None:
        (encoded.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))
         .write.format("kafka").option("topic", topic).options(**kafka_options).save())
        return encoded.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("msg_key"), "value")
    if folder is None:
        raise ValueError("either folder or kafka_options is required")
    encoded.write.mode("errorifexists").option("lineSep", "\n").text(folder)
    return read_published(events.sparkSession, folder, topic)


def read_published(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Messages written to a folder target, one per line, as (topic, msg_key, value)."""
    lines = spark.read.option("lineSep", "\n").text(folder)
    return lines.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("msg_key"), "value")


def start_publish_stream(events: DataFrame, topic: str, checkpoint_dir: str, folder: str | None = None,
                         kafka_options: dict[str, str] | None = None, available_now: bool = True):
    """Continuously publish rows of a streaming DataFrame as JSON messages."""
    encoded = encode_events(events)
    if kafka_options is not None:
        writer = (encoded.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))
                  .writeStream.format("kafka").option("topic", topic).options(**kafka_options))
    else:
        writer = encoded.writeStream.format("text").option("path", folder).option("lineSep", "\n")
    writer = writer.option("checkpointLocation", checkpoint_dir).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
