"""Streaming jobs on small folders built by the tests."""

import os
import time

import pytest
from salesmetrics.sources.topic import parse_messages
from salesmetrics.streaming.windowed import windowed_revenue


def write_file(folder, name, lines, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(l + "\n" for l in lines))
    os.utime(path, (mtime, mtime))


def totals(rows):
    rev = sum(r.total_revenue for r in rows if r.total_revenue is not None)
    orders = sum(r.total_orders for r in rows)
    top = sorted(rows, key=lambda r: (r.total_revenue is None, -(r.total_revenue or 0),
                                      r.country is None, r.country or ""))[0].country
    return len(rows), round(rev, 2), orders, top


def test_windowed_revenue_parses_each_message_once(spark):
    messages = spark.range(1).selectExpr("timestamp_seconds(id) kafka_timestamp", "cast(cast(id as string) as binary) value")
    plan = windowed_revenue(parse_messages(messages))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def kpis_of_lines(lines):
    from model import kpis, parse_event
    return kpis([parse_event(line) for line in lines])
