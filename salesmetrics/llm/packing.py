"""Packing tokenised documents into training sequences of equal attention cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.byte_bpe import encoding_of, token_ids

END_OF_TEXT = {"<|endoftext|>": 50256}
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(documents: DataFrame, ranks: bytes, capacity: int = 1024, separator: int = 0, window: int = 2048) -> DataFrame:
    """Assigns every token of every document to one place in a sequence of ``capacity`` tokens.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored. A document
    is its text's ids, then ``separator``; a null text counts as empty. Whole sequences are cut
    from the front of long documents. The remainders are packed within windows of about
    ``window`` sequences of each partition, so nothing is shuffled: in descending length, each
    goes to the sequence of the lowest cost that has room for it, and is cut only where none
    has. A window has just enough sequences for its tokens, so at most one sequence's worth of
    padding arises in each.

    Returns a row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(ranks, END_OF_TEXT)
        next_id = TaskContext.get().partitionId() << 40
        held, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                held.append((doc_id, np.append(token_ids(encoding, text), separator).astype("<u4")))
                tokens += len(held[-1][1])
                if tokens >= window * capacity:
                    pieces, used = place(held, capacity, next_id)
                    yield pieces
                    held, tokens, next_id = [], 0, next_id + used
        if held:
            yield place(held, capacity, next_id)[0]

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, PIECES)


def place(documents: list[tuple[int, np.ndarray]], capacity: int, first_id: int) -> tuple[pa.RecordBatch, int]:
    """Pieces of one window's documents, and the number of sequences that they fill."""
    pieces, used = [], 0  # document, start, length, sequence, offset
    rests = np.empty(len(documents), np.int64)
    for k, (_, ids) in enumerate(documents):
        whole = len(ids) // capacity
        pieces += [(k, i * capacity, capacity, used + i, 0) for i in range(whole)]
        used += whole
        rests[k] = len(ids) - whole * capacity
    room = np.full(-(-rests.sum() // capacity), capacity, np.int64)
    cost = np.zeros(len(room))
    for k in np.argsort(-rests, kind="stable").tolist():
        left = int(rests[k])
        while left:
            fits = room >= left
            at = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            length = min(left, int(room[at]))
            pieces.append((k, len(documents[k][1]) - left, length, used + at, capacity - int(room[at])))
            room[at] -= length
            cost[at] += attention_cost(length, capacity)
            left -= length
    k, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces))
    ids = [documents[i][1][a : a + n].tobytes() for i, a, n in zip(k.tolist(), start.tolist(), length.tolist())]
    columns = [pa.array([documents[i][0] for i in k.tolist()], pa.int64()), start, length, pa.array(ids, pa.binary()), np.array([len(x[1]) for x in documents])[k], first_id + sequence, offset]
    return pa.record_batch(dict(zip(("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"), columns))), used + len(room)


def attention_cost(length: int, capacity: int) -> float:
    """Relative cost of a piece: a linear part, and a quadratic one that equals it at full length."""
    return length + length * length / capacity
