"""KPI snapshot files: CSV text parsed by column name, and versioned snapshot writes.

A snapshot is CSV with the header ``country,total_revenue,total_orders,avg_order_value``
(extra or reordered columns allowed). Lines end in ``\\n`` or ``\\r\\n``; fields may be
double-quoted with doubled quotes inside.

Snapshots are written one directory per batch id (``v=000012``) below a root. Spark's
commit protocol adds the ``_SUCCESS`` marker only once the whole version is in place,
and readers take only versions with the marker, so a reader never sees a half-written
version and the previous version stays readable while the next is written.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.session import materialize
from salesmetrics.sources import files

SNAPSHOT_COLUMNS = ["country", "total_revenue", "total_orders", "avg_order_value"]
# Rows per snapshot CSV file: a country table is one file, a large key set several.
ROWS_PER_SNAPSHOT_FILE = 1_000_000
SUCCESS_MARKER = "_SUCCESS"

# One CSV field after its leading comma: a quoted field (doubled quotes inside) or a run
# without commas. Lines get a leading comma so that every field, even an empty first
# one, is a non-empty match. Possessive loops keep the matcher's stack flat however long
# a field is.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_BLANK = r"^\s*$"


def csv_lines(content: Column) -> Column:
    """The lines of a CSV text, split on ``\\n`` with a trailing ``\\r`` removed."""
    return F.transform(F.split(content, "\n"), lambda l: F.regexp_replace(l, "\r$", ""))


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.regexp_replace(F.regexp_extract(f, r'(?s)^"(.*)"$', 1), '""', '"'),
    ).otherwise(f))


def header_fields(content: Column) -> Column:
    """The fields of a CSV text's first line."""
    return csv_fields(F.element_at(csv_lines(content), 1))


def has_required_columns(header: Column) -> Column:
    """Whether a header has all four KPI columns (exact names, any order)."""
    cond = F.lit(True)
    for name in SNAPSHOT_COLUMNS:
        cond = cond & F.array_contains(header, F.lit(name))
    return cond


def has_data_rows(content: Column) -> Column:
    """Whether any non-blank line follows the header."""
    lines = csv_lines(content)
    rest = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(1)))
    return F.when(F.size(lines) < 2, F.lit(False)).otherwise(F.exists(rest, lambda l: ~l.rlike(_BLANK)))


def validity_reason(size_bytes: Column, content: Column) -> Column:
    """Why a snapshot file may not be used: the first of empty, blank, missing_column,
    no_rows; otherwise ok."""
    return (F.when(size_bytes == 0, F.lit("empty"))
            .when(F.coalesce(content, F.lit("")).rlike(_BLANK), F.lit("blank"))
            .when(~has_required_columns(header_fields(content)), F.lit("missing_column"))
            .when(~has_data_rows(content), F.lit("no_rows"))
            .otherwise(F.lit("ok")))


def _field(fields: Column, header: Column, name: str) -> Column:
    idx = F.array_position(header, F.lit(name)).cast("int")
    return F.when(idx > 0, F.try_element_at(fields, idx))


def _number(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_snapshot_rows(files: DataFrame, keep: list[str]) -> DataFrame:
    """One row per non-blank data line of each file whose header has the four columns.

    ``files`` needs ``content``; the columns in ``keep`` are carried along. A line with
    fewer fields than the header has nulls for the missing ones.
    """
    header = header_fields(F.col("content"))
    usable = files.withColumn("_header", header).filter(has_required_columns(F.col("_header")))
    lines = usable.select(*keep, "_header", F.posexplode(csv_lines(F.col("content"))).alias("_pos", "_line"))
    data = lines.filter((F.col("_pos") >= 1) & ~F.col("_line").rlike(_BLANK))
    data = data.withColumn("_fields", csv_fields(F.col("_line")))
    fields, hdr = F.col("_fields"), F.col("_header")
    country = _field(fields, hdr, "country")
    return data.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.when(country != "", country).alias("country"),
        _number(_field(fields, hdr, "total_revenue")).alias("total_revenue"),
        _field(fields, hdr, "total_orders").try_cast("bigint").alias("total_orders"),
        _number(_field(fields, hdr, "avg_order_value")).alias("avg_order_value"),
    )


# --- versioned snapshot directories ------------------------------------------------

def version_dir(root: str, batch_id: int) -> str:
    """Directory of snapshot version ``batch_id`` below ``root``."""
    return os.path.join(root, f"v={batch_id:06d}")


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether version ``batch_id`` below ``root`` has its success marker."""
    return files.exists(spark, os.path.join(version_dir(root, batch_id), SUCCESS_MARKER))


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the committed versions below ``root``, ascending."""
    out = []
    for name in files.list_names(spark, root):
        if name.startswith("v=") and is_committed(spark, root, int(name[2:])):
            out.append(int(name[2:]))
    return sorted(out)


def write_snapshot(kpis: DataFrame, root: str, batch_id: int, files: int | None = None,
                   key: str = "country") -> bool:
    """Write ``kpis`` as the snapshot version ``batch_id`` below ``root``.

    Money is written as plain decimals (no exponent), text untrimmed and quoted when
    needed with doubled quotes inside, null as an empty field and the empty string as
    ``""``. A version that is already committed is left as
    it is (a replayed batch); returns whether a new version was written. ``files`` is
    the number of CSV files of the version; by default one per million rows, so a KPI
    table is one file (Spark would otherwise add a header-only file for an empty first
    partition, which readers that check a version's first file reject).
    """
    if is_committed(kpis.sparkSession, root, batch_id):
        return False
    if files is None:
        kpis = materialize(kpis)
        files = max(1, -(-kpis.count() // ROWS_PER_SNAPSHOT_FILE))
    out = kpis.select(
        F.col(key),
        F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.col("total_orders"),
        F.col("avg_order_value").cast("decimal(38,2)").alias("avg_order_value"),
    )
    out = out.coalesce(files)
    (out.write.mode("overwrite")
     .option("header", "true")
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("encoding", "UTF-8")
     .csv(version_dir(root, batch_id)))
    return True


# Stands for a quoted empty field while reading, so "" and a missing value stay apart.
_EMPTY_MARK = "\u0000empty\u0000"


def read_snapshot_version(spark: SparkSession, root: str, batch_id: int, key: str = "country") -> DataFrame:
    """Read one committed version back, columns matched by name and typed."""
    if not is_committed(spark, root, batch_id):
        raise FileNotFoundError(f"snapshot version {batch_id} under {root} is not committed")
    df = (spark.read.option("header", "true")
          .option("multiLine", "true")
          .option("escape", '"')
          .option("emptyValue", _EMPTY_MARK)
          .option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false")
          .option("inferSchema", "false")
          .option("encoding", "UTF-8")
          .csv(version_dir(root, batch_id)))
    value = F.col(key).cast("string")
    return df.select(
        F.when(value == F.lit(_EMPTY_MARK), F.lit("")).otherwise(value).alias(key),
        _number(F.col("total_revenue")).alias("total_revenue"),
        F.col("total_orders").try_cast("bigint").alias("total_orders"),
        _number(F.col("avg_order_value")).alias("avg_order_value"),
    )


def read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version below ``root``, or None."""
    versions = committed_versions(spark, root)
    return read_snapshot_version(spark, root, versions[-1]) if versions else None


CATALOGUE_SCHEMA = (
    "file_id bigint, deployment string, source string, batch_id bigint, file_name string, "
    "committed boolean, modified_at timestamp, size_bytes bigint, content string"
)


def snapshot_catalogue(spark: SparkSession, roots: dict[str, str],
                       demo_files: dict[str, str] | None = None) -> DataFrame:
    """A catalogue of snapshots, one row per version or demo file, from snapshot roots on disk.

    ``roots`` maps a deployment to the snapshot root its stream writes; ``demo_files``
    maps a deployment to a shipped demo CSV. Files are read with Spark's ``binaryFile``
    source; a version is committed when its directory holds the success marker. The part
    files of one version are one snapshot: their rows follow each other under one header. File
    ids hash the deployment and path, so a demo file shared by deployments gets one id
    per deployment. The result feeds the catalogue operators (source selection,
    freshness, reports).
    """
    frames = []
    for deployment, root in roots.items():
        committed = committed_versions(spark, root)
        if not files.list_names(spark, root):
            continue
        raw = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
               .option("recursiveFileLookup", "true").load(root))
        version = F.regexp_extract(F.col("path"), r"/v=(\d+)/[^/]*$", 1)
        parts = raw.groupBy(version.alias("version")).agg(F.sort_array(F.collect_list(
            F.struct("path", "modificationTime", "length", F.decode("content", "UTF-8").alias("text")))).alias("parts"))
        path = F.col("parts")[0]["path"]
        batch = F.when(F.col("version") != "", F.col("version").cast("bigint"))
        later = F.transform(F.expr("slice(parts, 2, size(parts))"), lambda x: F.regexp_replace(x["text"], r"^[^\n]*\n?", ""))
        frames.append(parts.select(
            F.xxhash64(F.lit(deployment), path).alias("file_id"),
            F.lit(deployment).alias("deployment"),
            F.lit("live").alias("source"),
            batch.alias("batch_id"),
            F.regexp_extract(path, r"(v=\d+/[^/]*)$", 1).alias("file_name"),
            batch.isin(committed).alias("committed"),
            F.array_max("parts.modificationTime").alias("modified_at"),
            F.aggregate("parts.length", F.lit(0).cast("bigint"), lambda total, x: total + x).alias("size_bytes"),
            F.concat(F.col("parts")[0]["text"], F.array_join(later, "")).alias("content"),
        ))
    for deployment, path in (demo_files or {}).items():
        raw = spark.read.format("binaryFile").load(path)
        frames.append(raw.select(
            F.xxhash64(F.lit(deployment), "path").alias("file_id"), F.lit(deployment).alias("deployment"),
            F.lit("demo").alias("source"), F.lit(None).cast("bigint").alias("batch_id"),
            F.regexp_extract(F.col("path"), r"([^/]*)$", 1).alias("file_name"), F.lit(True).alias("committed"),
            F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"),
            F.decode(F.col("content"), "UTF-8").alias("content"),
        ))
    if not frames:
        return spark.createDataFrame([], CATALOGUE_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
