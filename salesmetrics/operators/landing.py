"""Validation of JSON-lines landing files before a file stream reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.functions.parsing import with_parsed_events
from salesmetrics.session import materialize

_BLANK = r"^\s*$"


def fingerprint_aggregates() -> list:
    """Line count and two order-sensitive hashes of a file's lines, as aggregates.

    Each line is hashed with its line number and the hashes are summed as exact
    decimals, so the fingerprint needs no ordered collection of a file's lines.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("second"), F.col("line"), F.col("line_no")).cast("decimal(20,0)")
    return [F.count(F.lit(1)).alias("_lines"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")]


def landing_file_report(lines: DataFrame) -> DataFrame:
    """Per file: line count, blank and unparseable lines, and the earlier file it copies.

    One aggregation over the lines gives each file's counts and fingerprint (one row per
    file, checkpointed once since three branches read it). Files with
    equal fingerprints form candidate groups; each file is compared with the earliest
    file of its group (by modification time, then path) line by line, so a copy is
    confirmed exactly without pairing every file with every other. Within a group the
    first file sorts before every other, so only later files get a copy_of.
    """
    parsed = with_parsed_events(lines.withColumn("_text", F.col("line")), "_text", keep_object_flag=True)
    blank = F.col("line").rlike(_BLANK)
    per_file = materialize(parsed.groupBy("file_path").agg(
        F.max("modified_at").alias("modified_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(blank.cast("bigint")).alias("blank_lines"),
        F.sum((~blank & ~F.col("is_object")).cast("bigint")).alias("unparseable_lines"),
        *fingerprint_aggregates(),
    ))
    fingerprint = ["_lines", "_h1", "_h2"]
    # The earliest file of each fingerprint group, by an aggregate (partial per task), so
    # a group with very many copies never lands whole in one task.
    earliest = per_file.groupBy(*fingerprint).agg(
        F.min(F.struct("modified_at", "file_path")).getField("file_path").alias("_first"))
    candidates = (per_file.join(earliest, fingerprint)
                  .filter(F.col("_first") != F.col("file_path"))
                  .select("file_path", "_first", "_lines"))
    # Confirm line by line: every line of the candidate equals the first file's line.
    mine = lines.select("file_path", "line_no", F.col("line").alias("_mine"))
    theirs = lines.select(F.col("file_path").alias("_first"), "line_no", F.col("line").alias("_theirs"))
    confirmed = (candidates.join(mine, "file_path")
                 .join(theirs, ["_first", "line_no"], "left")
                 .groupBy("file_path", "_first", "_lines")
                 .agg(F.sum(F.when(F.col("_mine") == F.col("_theirs"), 1).otherwise(0)).alias("_equal"))
                 .filter(F.col("_equal") == F.col("_lines"))
                 .select("file_path", F.col("_first").alias("copy_of")))
    return (per_file.join(confirmed, "file_path", "left")
            .select("file_path", "modified_at", "lines", "blank_lines", "unparseable_lines", "copy_of"))
