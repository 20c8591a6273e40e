import unicodedata

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from model import decode, kpis, parse_event
from salesmetrics.plans import topic_health as jobs

SCALES = ["odd", "sf0.01", "sf0.1"]
TOPIC = "storefront.sales"


def messages(scale):
    return pq.read_table(f"{data_dir(scale)}/sale_messages.parquet").to_pylist()


def valid_utf8(b):
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


@pytest.mark.parametrize("scale", SCALES)
def test_dead_letters(spark, scale):
    expected = {}
    for r in messages(scale):
        v = r["value"]
        key = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        if v is None:
            expected[key] = ("null_value", None)
        elif not valid_utf8(v):
            expected[key] = ("invalid_utf8", decode(v))
        elif not parse_event(decode(v))["is_object"]:
            expected[key] = ("not_json", decode(v))
    got = {(r.topic, r.kafka_partition, r.kafka_offset): (r.reason, r.value_text)
           for r in jobs.dead_letter_messages(spark, data_dir(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_event_quality_report(spark, scale):
    cats = ["null_value", "unparseable", "null_order_id", "null_product_id", "null_country", "null_price",
            "null_quantity", "null_event_time", "negative_quantity", "clean"]
    expected = {}
    for r in messages(scale):
        t = r["topic"]
        for c in cats:
            expected.setdefault((t, c), 0)
        if r["value"] is None:
            expected[(t, "null_value")] += 1
            continue
        e = parse_event(decode(r["value"]))
        if not e["is_object"]:
            expected[(t, "unparseable")] += 1
            continue
        hit = False
        for f in ["order_id", "product_id", "country", "price", "quantity", "event_time"]:
            if e[f] is None:
                expected[(t, f"null_{f}")] += 1
                hit = True
        if e["quantity"] is not None and e["quantity"] < 0:
            expected[(t, "negative_quantity")] += 1
            hit = True
        if not hit:
            expected[(t, "clean")] += 1
    got = {(r.topic, r.category): r.messages for r in jobs.event_quality_report(spark, data_dir(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_duplicate_order_ids(spark, scale):
    groups = {}
    for r in messages(scale):
        if r["topic"] != TOPIC or r["value"] is None:
            continue
        oid = parse_event(decode(r["value"]))["order_id"]
        if oid is not None:
            groups.setdefault(oid, []).append(r["value"])
    expected = {k: (len(v), len(set(v))) for k, v in groups.items() if len(v) >= 2}
    got = {r.order_id: (r.messages, r.distinct_payloads)
           for r in jobs.duplicate_order_ids(spark, data_dir(scale)).collect()}
    assert got == expected


def normal(s):
    return unicodedata.normalize("NFKC", s).strip().casefold()


@pytest.mark.parametrize("scale", SCALES)
def test_country_name_variants(spark, scale):
    counts = {}
    for r in messages(scale):
        if r["topic"] != TOPIC or r["value"] is None:
            continue
        c = parse_event(decode(r["value"]))["country"]
        if c is not None:
            counts[c] = counts.get(c, 0) + 1
    forms = {}
    for c in counts:
        forms.setdefault(normal(c), set()).add(c)
    expected = {c: (normal(c), n) for c, n in counts.items() if len(forms[normal(c)]) >= 2}
    got = {r.spelling: (r.normal_form, r.messages) for r in jobs.country_name_variants(spark, data_dir(scale)).collect()}
    assert got == expected


def test_normal_form_law():
    # Spellings made up for the test.
    from salesmetrics.operators.quality import normal_form
    base = normal_form("Curaçao")
    for s in ["CURAÇAO", "  curaçao\t", "Curaçao", "　Curaçao "]:
        assert normal_form(s) == base


@pytest.mark.parametrize("scale", SCALES)
def test_offset_gap_report(spark, scale):
    groups = {}
    for r in messages(scale):
        groups.setdefault((r["topic"], r["kafka_partition"]), []).append(r)
    expected = {}
    for k, rs in groups.items():
        offs = [r["kafka_offset"] for r in rs]
        ts = [r["kafka_timestamp"].replace(tzinfo=None) for r in rs]
        expected[k] = (len(rs), min(offs), max(offs), max(offs) - min(offs) + 1 - len(rs), min(ts), max(ts))
    got = {(r.topic, r.kafka_partition): (r.messages, r.first_offset, r.last_offset, r.missing_offsets,
                                          r.first_time, r.last_time)
           for r in jobs.offset_gap_report(spark, data_dir(scale)).collect()}
    assert got == expected


def _committed(scale):
    cps = pq.read_table(f"{data_dir(scale)}/stream_checkpoints.parquet").to_pylist()
    last = {}
    for c in cps:
        if c["committed"]:
            last[c["query_name"]] = max(last.get(c["query_name"], -1), c["batch_id"])
    out = {}
    for c in cps:
        key = (c["query_name"], c["topic"], c["kafka_partition"])
        b = last.get(c["query_name"])
        out.setdefault(key, (b, None))
        if b is not None and c["batch_id"] == b:
            out[key] = (b, c["end_offset"])
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_checkpoint_lag(spark, scale):
    msgs = messages(scale)
    expected = {}
    for (q, t, p), (b, off) in _committed(scale).items():
        part = [m["kafka_offset"] for m in msgs if m["topic"] == t and m["kafka_partition"] == p]
        pending = sum(1 for o in part if off is None or o >= off)
        expected[(q, t, p)] = (b, off, max(part) + 1 if part else None, pending)
    got = {(r.query_name, r.topic, r.kafka_partition): (r.last_committed_batch, r.committed_offset,
                                                        r.end_of_topic, r.pending_messages)
           for r in jobs.checkpoint_lag(spark, data_dir(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_kpis_since_checkpoint(spark, scale):
    committed = _committed(scale)
    query = min(q for q, _, _ in committed)
    parts = {(t, p): off for (q, t, p), (_, off) in committed.items() if q == query}
    pending = [parse_event(decode(m["value"])) for m in messages(scale)
               if (m["topic"], m["kafka_partition"]) in parts
               and (parts[(m["topic"], m["kafka_partition"])] is None
                    or m["kafka_offset"] >= parts[(m["topic"], m["kafka_partition"])])]
    expected = kpis(pending)
    got = {r.country: (r.total_revenue, r.total_orders, r.avg_order_value)
           for r in jobs.kpis_since_checkpoint(spark, data_dir(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_landing_file_report(spark, scale):
    rows = pq.read_table(f"{data_dir(scale)}/landing_lines.parquet").to_pylist()
    files = {}
    for r in rows:
        files.setdefault(r["file_path"], {"t": r["modified_at"], "lines": {}})["lines"][r["line_no"]] = r["line"]
    expected = {}
    order = sorted(files, key=lambda p: (files[p]["t"], p))
    for p, f in files.items():
        lines = list(f["lines"].values())
        blank = sum(1 for l in lines if l.strip(" \t\n\r\x0b\x0c") == "")
        bad = sum(1 for l in lines if l.strip(" \t\n\r\x0b\x0c") != "" and not parse_event(l)["is_object"])
        copy = None
        for q in order:
            if q == p:
                break
            if files[q]["lines"] == f["lines"]:
                copy = q
                break
        expected[p] = (f["t"].replace(tzinfo=None), len(lines), blank, bad, copy)
    got = {r.file_path: (r.modified_at, r.lines, r.blank_lines, r.unparseable_lines, r.copy_of)
           for r in jobs.landing_file_report(spark, data_dir(scale)).collect()}
    assert got == expected
