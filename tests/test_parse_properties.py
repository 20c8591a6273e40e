"""Property test: the Spark parser agrees with the plain-Python model on random messages."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from model import parse_event
from salesmetrics.sources.topic import parse_messages

FIELDS = ["order_id", "product_id", "country", "price", "quantity", "event_time", "Country", "extra"]

scalar = st.one_of(
    st.none(), st.booleans(),
    st.integers(min_value=-(2 ** 40), max_value=2 ** 40),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(max_size=12),
    st.sampled_from(["2", "2.0", "NaN", "US", " uk ", "Curaçao", "ü\n\"x\"", ""]),
)
value = st.one_of(scalar, st.lists(scalar, max_size=2), st.dictionaries(st.sampled_from(["a", "b"]), scalar, max_size=2))


@st.composite
def message(draw):
    obj = draw(st.dictionaries(st.sampled_from(FIELDS), value, max_size=8))
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()),
                      separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    special = draw(st.sampled_from(["", "nan", "inf", "float_qty", "broken", "array", "bom", "trail", "ws"]))
    if special == "nan":
        text = text[:-1] + (', ' if obj else '') + '"price": NaN}'
    elif special == "inf":
        text = text[:-1] + (', ' if obj else '') + '"price": -Infinity}'
    elif special == "float_qty":
        text = text[:-1] + (', ' if obj else '') + '"quantity": 3.0}'
    elif special == "broken":
        text = text[: max(0, len(text) // 2)]
    elif special == "array":
        text = "[" + text + "]"
    elif special == "bom":
        text = "﻿" + text
    elif special == "trail":
        text = text + " x"
    elif special == "ws":
        text = " \t" + text + "\r\n"
    return text


@settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(message(), min_size=50, max_size=150))
def test_parser_matches_model(spark, texts):
    rows = [("t", 0, i, t.encode("utf-8")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, value binary")
    got = {r.kafka_offset: r for r in parse_messages(df).collect()}
    for i, t in enumerate(texts):
        e, g = parse_event(t), got[i]
        for f in ("order_id", "product_id", "country", "quantity", "event_time"):
            assert getattr(g, f) == e[f], (t, f, getattr(g, f), e[f])
        assert g.price == e["price"], (t, g.price, e["price"])
        rev = None if e["revenue"] is None else float(e["revenue"])
        assert g.revenue == rev, (t, g.revenue, rev)


def test_text_after_the_object_is_not_an_event(spark):
    from salesmetrics.functions.parsing import with_parsed_events
    sale = '{"order_id":"a","price":1.5,"quantity":2}'
    texts = [sale, f" {sale}\n", f"{sale} {sale}", f"{sale}}}", f"{sale} junk }}", f"{sale},{sale}", f"[{sale}]", f"{sale}]", f"{sale}],[{sale}", "null", ""]
    rows = with_parsed_events(spark.createDataFrame(list(enumerate(texts)), "i int, value_text string")).orderBy("i").collect()
    assert [r.order_id for r in rows] == ["a", "a"] + [None] * 9


def test_repeated_key_in_a_field_nulls_that_field_alone(spark):
    from salesmetrics.functions.parsing import with_parsed_events
    text = '{"order_id":"a","product_id":{"k":1,"k":2},"price":1.5}'
    row = with_parsed_events(spark.createDataFrame([(text,)], "value_text string")).first()
    assert (row.order_id, row.product_id, row.price) == ("a", None, 1.5)
