import math
import re
from collections import Counter
from itertools import permutations

from conftest import data_dir
from salesmetrics.llm.filter_audit import audit
from salesmetrics.llm.queries import filter_interactions

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_audit(documents, labels):
    """The same counts, one document and one order at a time."""
    first = {}
    for doc_id, text, _ in documents:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, t in labels if t == 1}
    rows, shapley = Counter(), Counter()
    for doc_id, text, lang in documents:
        text, part = text or "", lang or ""
        words = WORD.findall(text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                key, removed = (part, order, step), failed[letter] and not gone
                rows[key, "redundant"] += failed[letter] and gone
                rows[key, "unique"] += failed[letter] and sum(failed.values()) == 1
                gone |= removed
                rows[key, "kept"] += not gone
                rows[key, "removed"] += removed
                rows[key, "good"] += removed and doc_id in good
                rows[key, "toxic"] += removed and doc_id in toxic
                shapley[part, letter] += removed
    names = ("kept", "removed", "redundant", "unique", "good", "toxic")
    return {key: (*(rows[key, x] for x in names), shapley[key[0], key[1][key[2] - 1]]) for key, _ in rows}


def as_dict(result):
    return {tuple(r[:3]): tuple(r[3:10]) for r in result.collect()}


def test_every_order_equals_plain_counts_on_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(300))
    texts = [None, "", " \n", long, long, long + " x", long.upper(), "a b " * 200, "a b " * 200 + "$", "ÀÉ " * 150, long + " y", "#", "#"]
    documents = [(100 - i, text, ("en", None, "", "fr")[i % 4]) for i, text in enumerate(texts)] + [(100, None, "en")]
    labels = [(100, 1, 0), (96, 1, 1), (96, 1, 1), (95, None, None), (94, 0, 1), (93, 7, 1), (5, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*d, "x", 0) for d in documents], "doc_id long, text string, lang string, quality string, n long")
    found = audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert as_dict(found) == plain_audit(documents, labels)
    assert found.count() == 3 * math.factorial(5) * 5


def test_no_documents_and_no_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int, toxic int")
    assert audit(none, none).count() == 0
    one = spark.createDataFrame([(1, "a", "en")], "doc_id long, text string, lang string")
    assert as_dict(audit(one, none)) == plain_audit([(1, "a", "en")], [])


def test_stored_tables(spark):
    folder = data_dir("odd")
    documents = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    assert as_dict(filter_interactions(spark, folder)) == plain_audit(documents, labels)
