"""Reading corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.session import checkpoint_root, new_work_dir
from salesmetrics.sources.tables import read_table

__all__ = ["broadcast_if_small", "read_table", "rewritten", "stored"]

BROADCAST_BYTES = 64 << 20


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Cuts the lineage, so later steps neither repeat the work nor depend on the executors
    that did it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def rewritten(df: DataFrame) -> DataFrame:
    """``df`` written to files in the shared checkpoint folder and read again, for tables that rounds of joins renew.

    A checkpoint keeps the estimate of its size, and a join multiplies those of its sides. So the
    estimate gets twice as many digits with every join, until the driver's memory is full of
    them. The size of files is known.
    """
    spark, folder = df.sparkSession, new_work_dir(df.sparkSession, "table")
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, computed once, and marked for a broadcast if its rows take at most BROADCAST_BYTES."""
    df = stored(df)
    size = df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df
