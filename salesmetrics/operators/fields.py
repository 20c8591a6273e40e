"""Which fields and types JSON messages really carry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmetrics.functions.parsing import EVENT_FIELDS, decode_utf8, is_json_object, parse_raw, parse_variant
from salesmetrics.session import materialize

FOUND = ["topic", "kafka_partition", "kafka_offset", "path", "type"]


def field_inventory(messages: DataFrame) -> DataFrame:
    """In how many messages of each topic a field has each type, nested fields included.

    ``messages`` needs ``topic``, its position and ``value``; values that are not one JSON object
    are ignored. ``path`` joins field names by ``.`` and adds ``[]`` for the elements of an
    array. ``type`` is string, integer, decimal, boolean, null, object or array; a whole number of
    over 18 digits counts as integer, with or without a decimal point.

    Returns ``topic, path, type, messages`` and ``declared``, whether it is one of the event fields.
    """
    text = decode_utf8(F.col("value"))
    objects = messages.where(is_json_object(parse_raw(text, EVENT_FIELDS[:1])))
    top = _typed(objects.select(*FOUND[:3], F.lit(None).cast("string").alias("path"), F.explode(_fields(parse_variant(text))).alias("name", "value")), "")
    # Other paths than plain names can stem from several places of a message, so they are made distinct.
    inner = F.col("path").contains(".") | F.col("path").contains("[]")
    deeper = [materialize(top.where(inner | F.col("type").isin("object", "array")))]
    while not (held := deeper[-1].where("type in ('object', 'array')")).isEmpty():
        fields = held.where("type = 'object'").select(*FOUND[:4], F.explode(_fields(F.col("value"))).alias("name", "value"))
        elements = held.where("type = 'array'").select(*FOUND[:4], F.lit("[]").alias("name"), F.explode(F.col("value").cast("array<variant>")).alias("value"))
        deeper.append(materialize(_typed(fields, ".").union(_typed(elements, ""))))
    nested = reduce(DataFrame.union, (level.select(*FOUND) for level in deeper)).where(inner).distinct()
    counts = [rows.groupBy("topic", "path", "type").agg(F.count("*").alias("messages")) for rows in (top.where(~inner), nested)]
    return counts[0].union(counts[1]).withColumn("declared", F.col("path").isin(*EVENT_FIELDS))


def _fields(value: Column) -> Column:
    return value.cast("map<string,variant>")


def _typed(rows: DataFrame, joint: str) -> DataFrame:
    """Rows of ``name`` and ``value`` below a ``path`` as rows of their own path and type."""
    kind = F.coalesce(F.schema_of_variant("value"), F.lit("VOID"))
    names = {"STRING": "string", "BIGINT": "integer", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    named = F.when(kind.rlike(r"^DECIMAL\((19|[23]\d),0\)"), "integer")
    for prefix, name in names.items():
        named = named.when(kind.startswith(prefix), name)
    path = F.concat(F.coalesce(F.concat("path", F.lit(joint)), F.lit("")), "name")
    return rows.select(*FOUND[:3], path.alias("path"), named.otherwise("decimal").alias("type"), "value")
