import math

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from model import decode, parse_event
from salesmetrics.plans import topic_kpis as jobs

TOPIC = "storefront.sales"


def events(scale):
    rows = pq.read_table(f"{data_dir(scale)}/sale_messages.parquet", columns=["topic", "value"]).to_pylist()
    return [parse_event(decode(r["value"])) for r in rows if r["topic"] == TOPIC]


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_distinct_order_estimate(spark, scale):
    ids, counts = {}, {}
    for e in events(scale):
        counts[e["country"]] = counts.get(e["country"], 0) + (e["order_id"] is not None)
        if e["order_id"] is not None:
            ids.setdefault(e["country"], set()).add(e["order_id"])
    got = {r.country: (r.total_orders, r.distinct_orders_est)
           for r in jobs.approx_distinct_orders_by_country(spark, data_dir(scale)).collect()}
    assert set(got) == set(counts)
    close = 0
    for c, (n, est) in got.items():
        exact = len(ids.get(c, ()))
        assert n == counts[c]
        assert est <= 1.05 * n
        if exact == 0:
            assert est == 0
        close += abs(est - exact) <= 0.05 * exact
    assert close >= 0.95 * len(got)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_revenue_quantiles_rank_bound(spark, scale):
    groups = {}
    for e in events(scale):
        if e["revenue"] is not None:
            groups.setdefault(e["country"], []).append(float(e["revenue"]))
    got = {r.country: r for r in jobs.approx_line_revenue_quantiles(spark, data_dir(scale)).collect()}
    assert set(got) == set(groups)
    for c, values in groups.items():
        values.sort()
        n = len(values)
        r = got[c]
        assert r.lines == n
        for q, v in ((0.5, r.revenue_p50), (0.9, r.revenue_p90)):
            exact_rank = max(1, math.ceil(q * n))
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            # Some rank of the returned value lies within 0.01 n of the exact rank.
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n, (c, q, v, lo, hi, exact_rank)
