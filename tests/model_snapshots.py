"""A plain-Python model of the snapshot-catalogue rules, for brute-force checks."""

from __future__ import annotations

import csv
import re
from decimal import ROUND_HALF_UP, Decimal

REQUIRED = ["country", "total_revenue", "total_orders", "avg_order_value"]
_NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
_WHOLE = re.compile(r"^\s*[+-]?\d+\s*$")
_BLANK = re.compile(r"^[ \t\n\x0b\f\r]*$")


def lines_of(content: str) -> list[str]:
    return [l[:-1] if l.endswith("\r") else l for l in content.split("\n")]


def fields_of(line: str) -> list[str]:
    if line == "":
        return [""]
    return next(csv.reader([line]))


def number(v):
    if v is None or not _NUMBER.match(v):
        return None
    return float(v)


def whole(v):
    if v is None or not _WHOLE.match(v):
        return None
    return int(v)


def read_rows(f: dict) -> list[dict]:
    lines = lines_of(f["content"])
    header = fields_of(lines[0])
    if not all(c in header for c in REQUIRED):
        return []
    out = []
    for i, line in enumerate(lines[1:], start=2):
        if _BLANK.match(line):
            continue
        fields = fields_of(line)

        def get(name):
            idx = header.index(name)
            return fields[idx] if idx < len(fields) else None

        country = get("country")
        out.append({
            "file_id": f["file_id"], "line_no": i, "deployment": f["deployment"], "batch_id": f["batch_id"],
            "country": None if country in (None, "") else country,
            "total_revenue": number(get("total_revenue")),
            "total_orders": whole(get("total_orders")),
            "avg_order_value": number(get("avg_order_value")),
        })
    return out


def reason(f: dict) -> str:
    if f["size_bytes"] == 0:
        return "empty"
    if _BLANK.match(f["content"]):
        return "blank"
    lines = lines_of(f["content"])
    if not all(c in fields_of(lines[0]) for c in REQUIRED):
        return "missing_column"
    if not any(not _BLANK.match(l) for l in lines[1:]):
        return "no_rows"
    return "ok"


def versions(files: list[dict]) -> dict:
    out: dict = {}
    for f in files:
        if f["source"] != "live" or f["batch_id"] is None:
            continue
        out.setdefault((f["deployment"], f["batch_id"]), []).append(f)
    res = {}
    for k, fs in out.items():
        first = min(fs, key=lambda x: x["file_id"])
        res[k] = {
            "first": first, "committed": all(x["committed"] for x in fs),
            "valid": reason(first) == "ok", "last_modified": max(x["modified_at"] for x in fs),
        }
    return res


def select_source(files: list[dict]) -> dict:
    vs = versions(files)
    deps = sorted({f["deployment"] for f in files})
    out = {}
    for d in deps:
        committed = sorted(b for (dd, b), v in vs.items() if dd == d and v["committed"])
        demos = sorted((f for f in files if f["deployment"] == d and f["source"] == "demo"),
                       key=lambda x: x["file_id"])
        demo = demos[0] if demos else None
        if committed and vs[(d, committed[-1])]["valid"]:
            v = vs[(d, committed[-1])]
            out[d] = ("live", committed[-1], v["first"]["file_id"], v["last_modified"])
        elif demo is not None and reason(demo) == "ok":
            out[d] = ("demo", None, demo["file_id"], demo["modified_at"])
        else:
            good = [b for b in committed if vs[(d, b)]["valid"]]
            if good:
                out[d] = ("cached", good[-1], vs[(d, good[-1])]["first"]["file_id"], None)
            else:
                out[d] = ("unknown", None, None, None)
    return out


def half_up_text(v):
    if v is None:
        return None
    q = Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return "$" + format(float(q), ",.2f")
