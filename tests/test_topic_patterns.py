"""Field inventory, misspellings, sketches, levels and restatements against plain Python over the stored tables."""

import math
from collections import Counter
from datetime import date, datetime

import pytest

import model
from conftest import data_dir
from salesmetrics.operators.levels import level_starts
from salesmetrics.operators.quality import country_misspellings, normal_form
from salesmetrics.plans import topic_health


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


@pytest.fixture(scope="module")
def messages(spark, folder):
    rows = spark.read.parquet(f"{folder}/sale_messages.parquet").select("topic", "kafka_timestamp", "value").collect()
    return [(*r[:2], model.decode(r[2]), model.parse_event(model.decode(r[2]))) for r in rows]


@pytest.fixture(scope="module")
def sales(messages):
    return [(time, event) for topic, time, _, event in messages if topic == "storefront.sales"]


def event_day(text):
    try:
        return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S").date() if text and len(text) == 19 else None
    except ValueError:
        return None


def paths(value, path=""):
    kinds = {str: "string", bool: "boolean", int: "integer", float: "decimal", type(None): "null", dict: "object", list: "array"}
    if path:
        yield path, kinds[type(value)]
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from paths(inner, f"{path}.{name}" if path else name)
    if isinstance(value, list):
        for inner in value:
            yield from paths(inner, f"{path}[]")


def test_field_inventory(spark, folder, messages):
    expected = Counter((topic, *found) for topic, _, text, _ in messages if (obj := model.parse_object(text)) is not None for found in set(paths(obj)))
    found = topic_health.message_field_inventory(spark, folder).collect()
    assert {tuple(r)[:3]: r.messages for r in found} == expected
    assert {r.path for r in found if r.declared} == set(model.FIELDS)


def test_nested_and_mixed_fields(spark):
    # Messages made up for this test.
    texts = ['{"a":[1,"x",{"b":null},[2.5]],"a.b":true,"c":{"d":{}}}', '{"a":{"b":false},"a.b":true}', "[1]", "{"]
    rows = [("t", 0, i, text.encode()) for i, text in enumerate(texts)]
    found = topic_health.field_inventory(spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value binary")).collect()
    assert {tuple(r)[1:4] for r in found} == {(*k, n) for k, n in Counter(x for t in texts[:2] for x in set(paths(model.parse_object(t)))).items()}


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_misspellings(spark, folder, sales):
    made_up = ["Germny", "Germany", "Germany", " GERMANY", "Peru", "Pera", "Per", "", "x", "Ma", "aM", "Çad", "Cad", None]
    events = spark.createDataFrame([(c,) for c in made_up], "country string")
    for found, countries in ((country_misspellings(events), made_up), (topic_health.country_misspellings(spark, folder), [e["country"] for _, e in sales])):
        names = Counter(normal_form(c) for c in countries if c is not None)
        pairs = {tuple(sorted((a, b), key=lambda x: (-names[x], x))) for a in names for b in names if one_edit(a, b)}
        assert sorted(map(tuple, found.collect())) == sorted((b, a, names[b], names[a]) for a, b in pairs)


def test_levels_are_found_and_steady_series_kept():
    assert level_starts([10, 12, 9, 11, 10] * 6) == [0]
    assert level_starts([10, 12, 9, 11, 10] * 6 + [30, 31, 29] * 6 + [5, 4] * 9) == [0, 30, 48]
    assert level_starts([7]) == level_starts([7] * 50) == [0]
