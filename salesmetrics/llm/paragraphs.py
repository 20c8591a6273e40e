"""Passages that several documents share: near copies of paragraphs, and repeated words within others.

Whole paragraphs (lines) are near copies if the Jaccard similarity of their word shingles is
high. Banded MinHash values propose pairs, exact sets confirm them, and connected components make
groups, of which the first document keeps its paragraph.

What remains may still share words, across line breaks too. Every window of ``min_words`` words
is marked by the lowest hash of the shorter runs in it (Schleimer et al., "Winnowing", 2003).
Equal windows have equal marks, so only windows whose mark stands in several documents are
compared, and none that is shared can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.components import components
from salesmetrics.llm.tables import broadcast_if_small, stored
from salesmetrics.llm.words import LOWER
from salesmetrics.session import new_work_dir

SHINGLE_WORDS = 5
# 7 bands of 3 values propose 99 % of pairs with a similarity of 0.8, and nearly all above.
BANDS, BAND_ROWS = 7, 3
# Buckets of up to so many paragraphs are compared pair by pair.
PAIRWISE = 32

_random = np.random.default_rng(11)
_factors = _random.integers(1, 1 << 63, 2 + BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)
# White space has the number 0, capitals that of their small letters.
BLOCK = 1 << 18
_byte_numbers = _random.integers(1, 1 << 63, 256, dtype=np.uint64)[np.frombuffer(LOWER, np.uint8)]
_byte_numbers[[32, *range(9, 14)]] = 0
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _all_powers(factor: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count - 1, factor, np.uint64)))


_powers, _inverse_powers = _all_powers(_FACTOR, BLOCK), _all_powers(_INVERSE, BLOCK)

PLACE = "doc_id long, at long, words long, start long, end long"
LINES = f"{PLACE}, piece long, bands array<long>"
WINDOWS = f"{PLACE}, window long"


def shared_passages(documents: DataFrame, min_words: int = 20, min_similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that also stand, nearly the same, in another document.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Words are
    compared without regard to A-Z case. The document with the smallest doc_id keeps a passage,
    all others should lose it. Repeats within one document alone don't count.

    Returns a row per passage: ``doc_id``, ``start`` and ``end`` (byte offsets in the UTF-8
    text), ``words``, ``removed`` (false where it is kept whole) and ``first_doc_id``, the smallest
    doc_id that keeps a part of it. Null and empty texts and an empty table give no rows.
    """
    documents = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    copies = _copied_paragraphs(documents, min_words, min_similarity)
    places = copies.union(_repeated(documents, copies.where("first < doc_id"), min_words))
    by_document = places.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("at", "words", "start", "end", "first"))).alias("places"))
    return by_document.mapInArrow(_merged, "doc_id long, start long, end long, words long, removed boolean, first_doc_id long")


def _copied_paragraphs(documents: DataFrame, min_words: int, min_similarity: float) -> DataFrame:
    """Every paragraph with copies or near copies in other documents, with the first document of its group."""
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "paragraphs")
    documents.mapInArrow(lambda batches: _lines(batches, min_words), LINES).write.parquet(folder)
    lines = spark.read.parquet(folder)
    linked = components(_similar(documents, lines, min_similarity))
    grouped = linked.select(F.col("node").alias("piece"), "component").union(linked.select("component", "component").distinct())
    lines = lines.drop("bands").join(broadcast_if_small(grouped), "piece", "left").withColumn("component", F.coalesce("component", "piece"))
    return stored(lines.join(broadcast_if_small(_in_several(lines, "component")), "component").select("doc_id", "at", "words", "start", "end", "first"))


def _repeated(documents: DataFrame, removed: DataFrame, min_words: int) -> DataFrame:
    """Every window of ``min_words`` words that several documents hold outside their ``removed`` paragraphs."""
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "passages")
    gone = removed.groupBy("doc_id").agg(F.collect_list(F.struct("at", "words")).alias("gone"))
    documents = documents.join(broadcast_if_small(gone), "doc_id", "left")
    documents.mapInArrow(lambda batches: _marks(batches, min_words), "doc_id long, mark long").write.parquet(f"{folder}/marks")
    marks = spark.read.parquet(f"{folder}/marks")
    shared = broadcast_if_small(_in_several(marks, "mark").select("mark"))
    by_document = broadcast_if_small(marks.join(shared, "mark").groupBy("doc_id").agg(F.collect_list("mark").alias("marks")))
    documents.join(by_document, "doc_id").mapInArrow(lambda batches: _windows(batches, min_words), WINDOWS).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    return windows.join(_in_several(windows, "window"), "window").select("doc_id", "at", "words", "start", "end", "first")


def _in_several(table: DataFrame, key: str) -> DataFrame:
    return stored(table.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select(key, "first"))


def without_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents`` with the ``removed`` ones of ``passages`` cut out of their texts.

    Documents that consisted of nothing else are left out; all others keep their columns.
    """
    cuts = passages.where("removed").groupBy(F.col("doc_id").alias("_cut_id")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))

    joined = documents.join(cuts, F.col("doc_id") == F.col("_cut_id"), "left")
    text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(_without(F.col("text").cast("binary"), F.col("_cuts")))
    kept = joined.withColumn("text", text).where(F.col("_cuts").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.select(*documents.columns)


def _similar(documents: DataFrame, lines: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs of different paragraphs that are similar enough and connect all such pairs that share a band."""
    buckets = _buckets(lines)
    pairs = stored(_colliding(buckets).select(F.least("piece", "other").alias("a"), F.greatest("piece", "other").alias("b")).distinct())
    sets = _sets(documents, lines, pairs.select(F.explode(F.array("a", "b")).alias("piece")).distinct())
    links = stored(_confirmed(pairs, sets, min_similarity))
    apart = stored(_apart(buckets.where(F.col("size") > PAIRWISE), links))
    if apart.isEmpty():
        return links
    sets = _sets(documents, lines, apart.select("piece"))
    return links.union(_confirmed(_overlapping(sets.join(apart, "piece"), min_similarity), sets, min_similarity))


def _sets(documents: DataFrame, lines: DataFrame, pieces: DataFrame) -> DataFrame:
    """The shingles of the paragraphs ``pieces``."""
    places = lines.join(broadcast_if_small(pieces), "piece").groupBy("piece").agg(F.min(F.struct("doc_id", "start", "end")).alias("at"))
    by_document = places.groupBy(F.col("at.doc_id").alias("doc_id")).agg(F.collect_list(F.struct("piece", "at.start", "at.end")).alias("places"))
    return stored(documents.join(broadcast_if_small(by_document), "doc_id").mapInArrow(_shingle_sets, "piece long, shingles array<long>"))


def _confirmed(pairs: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    named = lambda name: sets.select(F.col("piece").alias(name), F.col("shingles").alias(f"{name}_set"))
    common, total = F.size(F.array_intersect("a_set", "b_set")), F.size("a_set") + F.size("b_set")
    return pairs.join(named("a"), "a").join(named("b"), "b").where(common >= min_similarity * (total - common)).select("a", "b")


def _apart(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """The pieces of all ``buckets`` that ``links`` don't connect as a whole, with their components."""
    groups = components(links).select(F.col("node").alias("piece"), "component")
    members = stored(buckets.select("key", "piece").join(groups, "piece", "left").withColumn("component", F.coalesce("component", "piece")))
    split = members.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return members.join(split, "key").select("piece", "component").distinct()


def _overlapping(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs from different components that may be similar enough; none that is gets lost.

    Similar sets share one of their rarest shingles (Bayardo et al., "Scaling Up All Pairs
    Similarity Search", 2007). Of those who share one, the largest component isn't paired with itself.
    """
    shingles = sets.select("piece", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    ranked = shingles.join(shingles.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1"), "shingle", "left")
    by_piece = ranked.groupBy("piece", "component", "size").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("often", F.lit(1)).alias("often"), "shingle"))).alias("ranked"))
    rarest = F.slice("ranked", 1, (F.col("size") - F.ceil(min_similarity * F.col("size") - 1e-9) + 1).cast("int"))
    rare = stored(by_piece.select("piece", "component", "size", F.explode(F.filter(rarest, lambda x: x["often"] > 1)["shingle"]).alias("shingle")))
    held = rare.groupBy("shingle", "component").agg(F.count("*").alias("pieces"))
    mixed = held.groupBy("shingle").agg(F.max_by("component", F.struct("pieces", "component")).alias("main"), F.count("*").alias("components")).where("components > 1")
    one = rare.join(mixed.select("shingle", "main"), "shingle").where("component != main").select("shingle", *(F.col(x).alias(f"_{x}") for x in ("piece", "component", "size")))
    near = F.least("size", "_size") >= min_similarity * F.greatest("size", "_size") - 1e-9
    found = one.join(rare, "shingle").where((F.col("component") != F.col("_component")) & near)
    return stored(found.select(F.least("piece", "_piece").alias("a"), F.greatest("piece", "_piece").alias("b")).distinct())


def _buckets(lines: DataFrame) -> DataFrame:
    """The paragraphs of every bucket, which is a band's value, and a finer key with the next band's."""
    after = F.concat(F.slice("bands", 2, BANDS - 1), F.slice("bands", 1, 1))
    banded = lines.select("piece", F.posexplode(F.arrays_zip(F.col("bands").alias("one"), after.alias("two"))).alias("band", "values"))
    keyed = lambda *values: banded.select(F.xxhash64("band", *values).alias("key"), "piece", F.xxhash64("band", "values.one", "values.two").alias("finer"))
    return _members(keyed("values.one"))


def _colliding(coarse: DataFrame) -> DataFrame:
    """Pairs ``piece`` and ``other`` of paragraphs that share a bucket, to begin with.

    Buckets of up to PAIRWISE paragraphs give all their pairs. Larger ones are split by the next
    band's value, and what is larger still is compared with two of its members. That connects
    most copies of one text; ``_apart`` finds what it leaves open.
    """
    fine = _members(coarse.where(F.col("size") > PAIRWISE).select(F.col("finer").alias("key"), "piece", "finer"))
    few = coarse.where(F.col("size") <= PAIRWISE).select("key", "piece").union(fine.where(F.col("size") <= PAIRWISE).select("key", "piece"))
    pairwise = few.join(few.select("key", F.col("piece").alias("other")), "key").where("piece < other").select("piece", "other")
    compared = fine.where(F.col("size") > PAIRWISE).select("piece", F.explode(F.array("least", "most")).alias("other")).where("piece != other")
    return pairwise.union(compared)


def _members(keyed: DataFrame) -> DataFrame:
    """The different pieces of every key that several have, with the key's ``size``, ``least`` and ``most`` piece."""
    keys = broadcast_if_small(keyed.groupBy("key").agg(F.min("piece").alias("least"), F.max("piece").alias("most")).where("least < most"))
    members = stored(keyed.join(keys, "key").distinct())
    return members.join(members.groupBy("key").agg(F.count("*").alias("size")), "key")


class Text:
    """Word hashes of a text, and where each word begins and ends and on which line it stands."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        inside = np.concatenate([[False], ~((data == 32) | ((data >= 9) & (data <= 13))), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = _word_hashes(data, self.starts, self.ends)
        self.lines = np.searchsorted(np.flatnonzero(data == 10), self.starts)

    def windows(self, width: int) -> np.ndarray:
        """A hash for every ``width`` words in a row, made from those of its two halves."""
        if width == 1:
            return self.hashes
        half, count = self.windows((width + 1) // 2), max(0, len(self.hashes) - width + 1)
        return _mixed(half[:count] * _factors[0] + _mixed(half[len(half) - count :]) * _factors[1])

    def marks(self, width: int) -> np.ndarray:
        """For every ``width`` words in a row, the lowest hash of the runs of half as many in them."""
        runs, reach = self.windows((width + 1) // 2), width // 2 + 1
        return sliding_window_view(runs, reach).min(axis=1).view(np.int64) if len(runs) >= reach else np.zeros(0, np.int64)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, whatever its A-Z case: the sum of its bytes' numbers times powers of a constant."""
    found, at = [np.zeros(0, np.uint64)], 0
    while at < len(starts):
        first = starts[at]
        end = max(at + 1, int(np.searchsorted(ends, first + BLOCK, side="right")))
        size = ends[end - 1] - first
        rising, falling = (_powers, _inverse_powers) if size <= BLOCK else (_all_powers(_FACTOR, size), _all_powers(_INVERSE, size))
        places = starts[at:end] - first
        numbers = _byte_numbers[data[first : first + size]] * rising[:size]
        found.append(np.add.reduceat(numbers, places) * falling[places])
        at = end
    return _mixed(np.concatenate(found))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _marks(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, data, gone in zip(batch["doc_id"].to_pylist(), batch["text"], batch["gone"]):
            text = Text(data.as_py() or b"")
            marks = np.unique(text.marks(min_words)[_remaining(text, gone, min_words)])
            yield pa.record_batch({"doc_id": pa.array(np.full(len(marks), doc_id)), "mark": pa.array(marks)})


def _remaining(text: Text, gone: pa.ListScalar, width: int) -> np.ndarray:
    """For every ``width`` words in a row, whether some of them lie outside the paragraphs ``gone``."""
    edges = np.zeros(len(text.hashes) + 1, np.int64)
    for place in gone.as_py() or ():
        edges[place["at"]] += 1
        edges[place["at"] + place["words"]] -= 1
    kept = np.append(0, np.cumsum(np.cumsum(edges[:-1]) == 0))
    return kept[width:] > kept[: max(0, len(kept) - width)]


def _windows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """The windows of each text that have one of its ``marks``."""
    for batch in batches:
        for doc_id, data, gone, marks in zip(batch["doc_id"].to_pylist(), batch["text"], batch["gone"], batch["marks"]):
            text = Text(data.as_py())
            at = np.flatnonzero(np.isin(text.marks(min_words), marks.values.to_numpy()) & _remaining(text, gone, min_words))
            columns = np.full(len(at), doc_id), at, np.full(len(at), min_words), text.starts[at], text.ends[at + min_words - 1], text.windows(min_words)[at].view(np.int64)
            yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["doc_id", "at", "words", "start", "end", "window"])


def _lines(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, len(batch), 256):
            rows = [x for doc_id, text in zip(*(batch[name][part : part + 256].to_pylist() for name in ("doc_id", "text"))) if text for x in _document_lines(doc_id, text, min_words)]
            columns = zip(*rows) if rows else [()] * 7
            yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, [pa.int64()] * 6 + [pa.list_(pa.int64())])], ["doc_id", "at", "words", "start", "end", "piece", "bands"])


def _document_lines(doc_id: int, data: bytes, min_words: int) -> Iterator[tuple]:
    text = Text(data)
    if not len(text.hashes):
        return
    raw, starts, ends = text.hashes.tobytes(), text.starts.tolist(), text.ends.tolist()
    number = lambda a, b: xxhash.xxh64_intdigest(raw[8 * a : 8 * b]) - (1 << 63)
    first = np.flatnonzero(np.diff(text.lines, prepend=-1))
    last = np.append(first[1:], len(text.lines))
    long = last - first >= max(min_words, SHINGLE_WORDS)
    if long.any():
        first, last, shingles = first[long], last[long], text.windows(SHINGLE_WORDS)
        # Between each line's shingles lie those that reach into the next line or belong to short ones.
        bounds = np.minimum(np.column_stack([first, last - SHINGLE_WORDS + 1]).ravel(), len(shingles) - 1)
        tail = last[-1] - SHINGLE_WORDS + 1 == len(shingles)
        bounds = bounds[:-1] if tail else bounds
        least = np.column_stack([np.minimum.reduceat(_mixed(shingles * f), bounds)[::2] for f in _factors[2:]])
        for a, b, row in zip(first.tolist(), last.tolist(), least):
            bands = [xxhash.xxh64_intdigest(x.tobytes()) - (1 << 63) for x in row.reshape(BANDS, BAND_ROWS)]
            yield doc_id, a, b - a, starts[a], ends[b - 1], number(a, b), bands


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist()):
            sets = [np.unique(Text(data[x["start"] : x["end"]]).windows(SHINGLE_WORDS)).view(np.int64) for x in places]
            yield pa.record_batch({"piece": pa.array([x["piece"] for x in places], pa.int64()), "shingles": pa.array(sets, pa.list_(pa.int64()))})


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places that overlap or follow one another as one passage; those kept only in part are left out."""
    for batch in batches:
        row = np.repeat(np.arange(len(batch)), pa.compute.list_value_length(batch["places"]).to_numpy())
        at, words, start, end, first = (x.to_numpy() for x in batch["places"].flatten().flatten())
        # Rows lie so far apart that no passage reaches into the next.
        begin, doc_id = (row << 40) + at, batch["doc_id"].to_numpy()[row]
        stop, removed = begin + words, first < doc_id
        cut = np.append(0, np.maximum.accumulate(stop[removed]))
        whole = ~removed & (cut[np.searchsorted(begin[removed], stop)] <= begin)
        for some in (removed, whole):
            if some.any():
                reached = np.maximum.accumulate(stop[some])
                new = np.flatnonzero(np.append(True, begin[some][1:] > reached[:-1]))
                length = np.maximum.reduceat(stop[some], new) - begin[some][new]
                columns = doc_id[some][new], start[some][new], np.maximum.reduceat(end[some], new), length, removed[some][new], np.minimum.reduceat(first[some], new)
                yield pa.record_batch([pa.array(x) for x in columns], ["doc_id", "start", "end", "words", "removed", "first_doc_id"])


def _without(text: Column, cuts: Column) -> Column:
    """The bytes ``text`` as a string without the sorted ``cuts``."""
    start = lambda i: F.coalesce(F.get(cuts, i - 1)["end"], F.lit(0)).cast("int")
    end = lambda data, i: F.coalesce(F.get(cuts, i)["start"], F.length(data)).cast("int")
    part = lambda data, i: data.substr(start(i) + 1, end(data, i) - start(i)).cast("string")
    # As an element of an array, the text is converted once for all its parts.
    return F.transform(F.array(text), lambda data: F.array_join(F.transform(F.sequence(F.lit(0), F.size(cuts)), lambda i: part(data, i)), ""))[0]
