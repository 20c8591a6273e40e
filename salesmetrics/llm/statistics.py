"""Counts that describe how a text is built, from whole texts in one pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmetrics.llm.words import word_blocks

WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals", "n_digits", "n_marks")

_byte = np.arange(256)
_starts = (_byte & 0xC0) != 0x80
_space = np.isin(_byte, [0x20, *range(0x09, 0x0E)])
_symbols, _marks = (np.isin(_byte, list(x)) for x in (b"#*$%&|<>", b"!?.,;:"))
_capitals, _digits = (_byte >= 65) & (_byte <= 90), (_byte >= 48) & (_byte <= 57)


def with_counts(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """The column ``key`` and the counts of every text; a null text has the counts of an empty one.

    Words are runs of characters other than ASCII white space. ``word_chars`` are code points
    in words. ``n_dup_lines`` are lines with a word that equal an earlier line.
    ``n_repeat_words`` are words inside a five-word window that occurs twice or more in the
    text. ``n_capitals`` and ``n_digits`` are ASCII characters, ``n_marks`` punctuation marks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([counts(x or b"") for x in batch["text"].to_pylist()], np.int64).reshape(-1, len(COUNTS))
            yield pa.record_batch({key: batch[key]} | dict(zip(COUNTS, np.ascontiguousarray(rows.T))))

    texts = documents.select(key, F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, T.StructType([texts.schema[key], *(T.StructField(x, T.LongType()) for x in COUNTS)]))


def counts(text: bytes) -> tuple[int, ...]:
    """The values of COUNTS for one text in UTF-8."""
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for block in word_blocks(text) for w in block], np.int64)
    seen, repeated, lines = set(), 0, text.split(b"\n")
    for line in lines:
        if line.strip():
            repeated += line in seen
            seen.add(line)
    total = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    of = lambda kind: int(total[kind].sum())
    return len(words), of(_starts & ~_space), of(_symbols), repeated, repeated_words(words), len(lines), len(numbers), of(_capitals), of(_digits), of(_marks)


def repeated_words(words: np.ndarray) -> int:
    """How many of the numbered words lie in a window of WINDOW words that occurs more than once."""
    if len(words) <= WINDOW:
        return 0
    pairs = _numbered(words[:-1], words[1:])
    windows = _numbered(_numbered(pairs[:-3], pairs[2:-1]), words[4:])
    again = np.flatnonzero(np.bincount(windows)[windows] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def _numbered(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers, equal for equal pairs alone."""
    return np.unique(a * (b.max() + 1) + b, return_inverse=True)[1]
