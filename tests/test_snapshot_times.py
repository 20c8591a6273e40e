"""Snapshots as readers saw them over time, against one pass per version in plain Python."""

import pytest

import model
import model_snapshots
from salesmetrics.operators.running import with_earlier


def plain_versions(files, messages):
    by_deployment = {}
    for (deployment, batch), version in model_snapshots.versions(files).items():
        if version["committed"]:
            by_deployment.setdefault(deployment, []).append((batch, version["first"], version["valid"]))
    for deployment, versions in by_deployment.items():
        demos = [f for f in files if f["deployment"] == deployment and f["source"] == "demo"]
        demo = min(demos, key=lambda f: f["file_id"], default=None)
        for batch, first, valid in versions:
            since = first["modified_at"]
            later = [f["modified_at"] for b, f, _ in versions if b > batch]
            if any(t <= since for t in later):
                continue
            until = min(later, default=None)
            best = max((b, f["file_id"]) for b, f, ok in [*versions, (-1, {"file_id": None, "modified_at": since}, True)] if ok and f["modified_at"] <= since)
            if valid:
                shown = "live", first["file_id"]
            elif demo and model_snapshots.reason(demo) == "ok":
                shown = "demo", demo["file_id"]
            else:
                shown = "unknown" if best[0] < 0 else "cached", best[1]
            sales = [event for time, event in messages if since <= time and (until is None or time < until)]
            revenue = [e["revenue"] for e in sales if e["revenue"] is not None]
            yield deployment, batch, since, until, *shown, len(sales), sum(e["order_id"] is not None for e in sales), model.round_cents(sum(revenue)) if revenue else None


def test_earlier_rows_of_a_series_across_buckets(spark):
    rows = [("a", 1, 5), ("a", 2, 9), ("a", 11, 1), ("a", 35, 2), ("b", 12, 7), ("b", 13, None), ("b", 14, 3)]
    table = spark.createDataFrame(rows, "key string, at int, x int").selectExpr("*", "at div 10 as tens")
    found = with_earlier(table, ["key"], "tens", [table["at"]], total=("sum", "x"), most=("max", "x")).collect()
    assert {(r.key, r["at"]): (r.total, r.most) for r in found} == {
        (k, at): (sum(v or 0 for j, t, v in rows if j == k and t < at), max((v for j, t, v in rows if j == k and t < at and v), default=None)) for k, at, _ in rows}
