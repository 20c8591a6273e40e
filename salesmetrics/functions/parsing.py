"""Decoding and parsing of sale event messages as column expressions.

A sale event is one JSON object with six fields. The rules, applied the same way to
topic messages, landing-file lines and round-tripped exports:

* The message value is decoded as UTF-8; invalid bytes become U+FFFD.
* The text must be one JSON object. JSON white space around it is fine; a byte-order
  mark, an array, a bare value, broken or truncated text is not. ``NaN`` and
  ``Infinity`` are accepted as number tokens.
* Field names are case-sensitive (``Country`` is not ``country``); extra fields,
  nested ones included, are ignored.
* ``order_id``, ``product_id``, ``country`` and ``event_time`` must be JSON strings,
  ``price`` a JSON number and ``quantity`` a JSON integer in int range. A field that is
  absent, null or of another JSON type is null on its own: ``"2"`` or ``2.0`` are not
  quantities, ``"18.61"`` is not a price.
* Text is kept exactly: no trimming, case change or Unicode normalisation.

Every field is read as a Spark ``VARIANT`` so the JSON token type of each value is
known; the whole parse stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmetrics.functions.money import price_to_decimal, line_revenue

EVENT_FIELDS = ("order_id", "product_id", "country", "price", "quantity", "event_time")
TEXT_FIELDS = ("order_id", "product_id", "country", "event_time")

# The fixed six-field schema applied on read; never an inferred one.
EVENT_SCHEMA = (
    "order_id STRING, product_id STRING, country STRING, "
    "price DOUBLE, quantity INT, event_time STRING"
)

# The text is parsed as the first element of an array that ends in a mark: only a text that
# is one whole JSON value leaves the mark in second place.
_END = "_end"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def decode_utf8(value: Column) -> Column:
    """Binary message value as text, invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    """Whether the binary value is well-formed UTF-8 (null for a null value)."""
    return F.is_valid_utf8(value.cast("string"))


def parse_raw(text: Column, fields: tuple[str, ...] = EVENT_FIELDS) -> Column:
    """Parse text into an array of a struct of variants and the end mark."""
    schema = ", ".join(f"{f}: VARIANT" for f in fields)
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]')), f"array<struct<{schema}, {_END}: INT>>", _JSON_OPTIONS)


def parse_variant(text: Column) -> Column:
    """The whole text as one variant, under the same JSON rules."""
    return F.from_json(text, "variant", _JSON_OPTIONS)


def is_json_object(raw: Column) -> Column:
    """True when the parsed text is one JSON object; false for null, broken or other text."""
    whole = lambda x: (F.size(x) == 2) & F.get(x, F.lit(0)).isNotNull() & (F.get(x, F.lit(1))[_END] == 1)
    # Names ``raw`` once, so that a filter on the result parses the text once.
    return F.coalesce(F.exists(F.array(raw), whole), F.lit(False))


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _text_field(raw: Column, name: str, ok: Column) -> Column:
    v = raw[name]
    return F.when(ok & (_variant_type(v) == F.lit("STRING")), F.try_variant_get(v, "$", "string"))


def _price_field(raw: Column, ok: Column) -> Column:
    v = raw["price"]
    t = _variant_type(v)
    is_number = t.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    return F.when(ok & is_number, F.try_variant_get(v, "$", "double"))


def _quantity_field(raw: Column, ok: Column) -> Column:
    v = raw["quantity"]
    return F.when(ok & _variant_type(v).isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "int"))


def with_parsed_events(df, text_col: str = "value_text", keep_object_flag: bool = False,
                       price_limit: bool = True):
    """Add the six event fields, ``price_exact`` and ``revenue`` parsed from a text column.

    ``price`` is rounded to 6 decimals and null when NaN, infinite or 10^12 or more in
    size (with ``price_limit=False`` only NaN and infinities are nulled, for lossless
    round trips); ``price_exact`` is the same value as ``DECIMAL(18,6)`` for exact sums;
    ``revenue`` is the exact product of price and quantity, as a double. The JSON parse
    runs once per row: the raw struct is built in one projection and read by the next.
    """
    raw_col = "_sale_raw"
    df = df.withColumn(raw_col, parse_raw(F.col(text_col)))
    df = df.withColumn("is_object", is_json_object(F.col(raw_col)))
    raw = F.get(F.col(raw_col), F.lit(0))
    ok = F.col("is_object")
    cols = {name: _text_field(raw, name, ok) for name in TEXT_FIELDS}
    cols["_price_raw"] = _price_field(raw, ok)
    cols["quantity"] = _quantity_field(raw, ok)
    df = df.withColumns(cols).drop(raw_col)
    df = df.withColumn("price_exact", price_to_decimal(F.col("_price_raw")))
    if price_limit:
        price = F.col("price_exact").cast("double")
    else:
        p = F.col("_price_raw")
        price = F.when(~F.isnan(p) & (F.abs(p) != F.lit(float("inf"))), F.round(p, 6))
    df = df.withColumns({
        "price": price,
        "revenue": line_revenue(F.col("price_exact"), F.col("quantity")).cast("double"),
    })
    df = df.drop("_price_raw")
    if not keep_object_flag:
        df = df.drop("is_object")
    return df


def with_typed_revenue(df):
    """Add ``price_exact`` and ``revenue`` to a table that already has typed columns."""
    price_exact = price_to_decimal(F.col("price"))
    return df.withColumns({
        "price_exact": price_exact,
        "revenue": line_revenue(price_exact, F.col("quantity")).cast("double"),
    })
