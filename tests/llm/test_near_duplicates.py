import random
import re

import numpy as np
import pytest
import xxhash

from salesmetrics.llm import vantage_tree
from salesmetrics.llm.components import components
from salesmetrics.llm.simhash import close_fingerprints, fingerprint, near_duplicates


def plain_fingerprint(text, width=3):
    table = {i: i + 32 for i in range(65, 91)}
    words = [w for w in text.translate(table).replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "one two", "A b C d É é a b c a b c", "x " * 300_000 + "y z"])
def test_fingerprint_equals_its_definition(text):
    assert fingerprint(text.encode(), 3) % 2**64 == plain_fingerprint(text)


def test_groups_equal_brute_force_over_odd_rows(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(60)) for _ in range(40)]
    texts = base + [t.replace("aa", "a", 1) for t in base] + base[:5] * 3 + [None, "", " ", "lone"]
    rows = [(i * 7 - 50, t, i) for i, t in enumerate(texts)]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id int")).collect()}
    prints = {i: plain_fingerprint(t or "") for i, t, _ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def near_points(count, seed=5):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, 2**63, count, dtype=np.uint64)
    near = points[: count // 4] ^ (np.uint64(1) << rng.integers(0, 63, count // 4).astype(np.uint64))
    return np.unique(np.concatenate([points, near]))


def brute_pairs(points, radius):
    a, b = np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= radius, 1))
    return {frozenset(x) for x in zip(points[a].tolist(), points[b].tolist())}


def test_every_close_pair_meets_once_in_the_tree():
    points = near_points(6000)
    found = [frozenset(x) for a, b in vantage_tree.close_pairs(points, np.ones(len(points), bool), 2) for x in zip(a.tolist(), b.tolist())]
    assert len(found) == len(set(found)) and set(found) == brute_pairs(points, 2)


def test_every_close_pair_meets_once_across_shards(spark):
    points = near_points(7000, seed=8)
    rows = spark.createDataFrame([(int(x),) for x in points.view(np.int64)], "fingerprint long")
    found = [frozenset((r.a % 2**64, r.b % 2**64)) for r in close_fingerprints(rows, 2).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_pairs(points, 2)


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (-5, -9), (-9, -5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {-5: -9}


def test_rounds_of_components_leave_a_small_size_estimate(spark, capsys):
    components(spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")).explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)
