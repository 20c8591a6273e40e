"""Readers for the stored tables the jobs work on.

Each table lives as Parquet under a tables folder, one dataset per name
(``<folder>/<name>.parquet``). Readers select only the columns a job needs so that
the scan prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` below ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """A stored table, optionally only some columns (pruned at the scan)."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df
