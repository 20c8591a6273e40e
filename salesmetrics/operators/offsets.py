"""Streaming-progress operators: committed offsets against what the topic holds.

The offset log (``stream_checkpoints``) has one row per query, batch and topic
partition, with the first offset not yet read after the batch. Only committed batches
count; a planned but uncommitted batch will be replanned on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.operators.joins import join_small

_POSITION = ["query_name", "topic", "kafka_partition"]


def committed_offsets(checkpoints: DataFrame) -> DataFrame:
    """One row per (query, topic, partition) in the log, with the query's last committed
    batch and that batch's end offset for the partition (both null if none)."""
    last = (checkpoints.filter(F.col("committed"))
            .groupBy("query_name").agg(F.max("batch_id").alias("last_committed_batch")))
    positions = checkpoints.select(*_POSITION).distinct()
    with_last = positions.join(last, "query_name", "left")
    ends = checkpoints.select(*_POSITION, F.col("batch_id").alias("last_committed_batch"),
                              F.col("end_offset").alias("committed_offset"))
    return with_last.join(ends, [*_POSITION, "last_committed_batch"], "left")


def pending_messages(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Messages at or above each query's committed offset of their partition (all of the
    partition when nothing is committed), tagged with the query name.

    ``offsets`` has one row per query and partition, a bookkeeping-sized table; it is
    broadcast behind a row-count check.
    """
    small = offsets.select(*_POSITION, "committed_offset")
    joined = join_small(messages, small, ["topic", "kafka_partition"])
    keep = F.col("committed_offset").isNull() | (F.col("kafka_offset") >= F.col("committed_offset"))
    return joined.filter(keep)


def checkpoint_lag(checkpoints: DataFrame, messages: DataFrame) -> DataFrame:
    """Per query and partition: last committed batch and offset, topic end and pending count.

    One pass over the messages: each is joined with the committed offsets of the
    queries reading its partition (a size-checked broadcast), then the topic end and
    the pending count are aggregated together per query and partition.
    """
    offsets = committed_offsets(checkpoints)
    small = offsets.select(*_POSITION, "committed_offset")
    joined = join_small(messages.select("topic", "kafka_partition", "kafka_offset"), small,
                        ["topic", "kafka_partition"])
    waiting = F.col("committed_offset").isNull() | (F.col("kafka_offset") >= F.col("committed_offset"))
    per_position = joined.groupBy(*_POSITION).agg(
        (F.max("kafka_offset") + F.lit(1)).alias("end_of_topic"),
        F.count(F.when(waiting, F.lit(1))).alias("pending_messages"))
    out = offsets.join(per_position, _POSITION, "left")
    return out.select(
        *_POSITION, "last_committed_batch", "committed_offset", "end_of_topic",
        F.coalesce("pending_messages", F.lit(0)).cast("bigint").alias("pending_messages"),
    )
