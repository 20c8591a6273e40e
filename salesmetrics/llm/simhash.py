"""Near-duplicate documents by SimHash fingerprints (Charikar 2002; Manku et al. 2007)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm import vantage_tree
from salesmetrics.llm.components import components
from salesmetrics.llm.tables import stored
from salesmetrics.llm.words import LOWER, word_blocks

# Fingerprints at home in one leaf of the tree, about; and those that the driver builds the tree from, at most.
LEAF_SIZE = 2048
SAMPLE_SIZE = 65_536


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in few bits.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Texts are
    lower-cased (A-Z), split at ASCII white space and cut into shingles of ``shingle_words``
    words, repeats included. Two fingerprints link at ``max_bits`` or fewer differing bits.

    Returns a row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id reachable over links, its own included. A text
    that is null, empty or blank has fingerprint zero and links like any other; a text of
    fewer words than a shingle is one shingle. An empty table gives no rows.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    prints = stored(texts.select("doc_id", fingerprint_udf(shingle_words)("text").alias("fingerprint")))
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    pairs = close_fingerprints(classes.select("fingerprint"), max_bits)
    first = lambda name: classes.select(F.col("fingerprint").alias(name), F.col("first_id").alias(f"{name}_id"))
    links = pairs.join(first("a"), "a").join(first("b"), "b").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    groups = components(links).select(F.col("node").alias("first_id"), "component")
    classes = stored(classes.join(groups, "first_id", "left").select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return prints.join(classes, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct fingerprints ``prints`` that differ in at most ``max_bits`` bits, each once.

    The driver builds the top of a vantage-point tree from a bounded sample; its leaves are
    the shards in which fingerprints meet, and each task grows the tree further in its shard.
    """
    prints = prints.select("fingerprint")
    leaves = min(prints.count() // LEAF_SIZE + 1, SAMPLE_SIZE // 16)
    sample = [x[0] for x in prints.orderBy(F.xxhash64("fingerprint")).limit(min(64 * leaves, SAMPLE_SIZE)).collect()]
    tree = vantage_tree.build(np.array(sample, np.int64).view(np.uint64), leaves, max_bits)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            for leaf, part, home in vantage_tree.places(tree, points, np.ones(len(points), bool), max_bits):
                yield pa.record_batch({"leaf": np.full(len(part), leaf, np.int32), "fingerprint": part.view(np.int64), "home": home})

    def meet(leaf: pa.Table) -> pa.Table:
        points, home = leaf["fingerprint"].to_numpy().view(np.uint64), leaf["home"].to_numpy()
        pairs = [*vantage_tree.close_pairs(points, home, max_bits)] or [(points[:0], points[:0])]
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*pairs))
        return pa.table({"a": a, "b": b})

    return prints.mapInArrow(place, "leaf int, fingerprint long, home boolean").groupBy("leaf").applyInArrow(meet, "a long, b long")


def fingerprint_udf(shingle_words: int):
    """A column function from UTF-8 bytes to their SimHash fingerprint as a signed long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return fingerprints


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's shingles."""
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for block in word_blocks((text or b"").translate(LOWER)):
        words = tail + block
        hashes = _shingle_hashes(words, shingle_words)
        ones += _bit_counts(hashes)
        total += len(hashes)
        tail = words[max(0, len(words) - shingle_words + 1) :]
    if tail and not total:
        ones, total = _bit_counts(_shingle_hashes(tail, len(tail))), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def _shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    return np.array([hashed(joined[a:b], 42) for a, b in zip(starts, ends[width - 1 :].tolist())], np.uint64)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
