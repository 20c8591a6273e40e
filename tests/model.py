"""A plain-Python model of the sale-event rules, used as a brute-force check.

It parses with the standard ``json`` module and sums with ``decimal``; it shares no
code with the Spark implementation.
"""

from __future__ import annotations

import json
import math
from decimal import ROUND_HALF_UP, Decimal

FIELDS = ("order_id", "product_id", "country", "price", "quantity", "event_time")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def decode(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", errors="replace")


def parse_object(text: str | None):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def price_6(p) -> Decimal | None:
    if isinstance(p, bool) or not isinstance(p, (int, float)):
        return None
    if isinstance(p, float) and (math.isnan(p) or math.isinf(p)):
        return None
    if abs(p) >= 1e12:
        return None
    return Decimal(repr(float(p))).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def parse_event(text: str | None) -> dict:
    obj = parse_object(text)
    out = {f: None for f in FIELDS}
    out["is_object"] = obj is not None
    if obj is None:
        out["price_exact"] = None
        out["revenue"] = None
        return out
    for f in ("order_id", "product_id", "country", "event_time"):
        v = obj.get(f)
        out[f] = v if isinstance(v, str) else None
    q = obj.get("quantity")
    out["quantity"] = q if isinstance(q, int) and not isinstance(q, bool) and INT_MIN <= q <= INT_MAX else None
    p = price_6(obj.get("price"))
    out["price_exact"] = p
    out["price"] = None if p is None else float(p)
    out["revenue"] = None if p is None or out["quantity"] is None else p * out["quantity"]
    return out


def round_cents(x: Decimal) -> float:
    return float(x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def kpis(events, key="country") -> dict:
    groups: dict = {}
    for e in events:
        k = tuple(e[c] for c in key) if isinstance(key, tuple) else e[key]
        g = groups.setdefault(k, [None, 0])
        if e["revenue"] is not None:
            g[0] = e["revenue"] if g[0] is None else g[0] + e["revenue"]
        if e["order_id"] is not None:
            g[1] += 1
    out = {}
    for k, (r, n) in groups.items():
        rev = None if r is None else round_cents(r)
        aov = None if (r is None or n == 0) else float((r / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        out[k] = (rev, n, aov)
    return out
