"""Byte-level BPE token ids with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the rank files' vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No match of the pattern reaches from a word character over a space, so texts may be cut there.
SAFE_CUT = re.compile(r"(?<=\w)(?= )")
BLOCK_CHARS = 100_000
# The library's pattern fails on about a million white-space characters in a row.
WHITE = "\\t-\\r \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000"
LONG_SPACE = re.compile(f"(?<![{WHITE}])[{WHITE}]{{{BLOCK_CHARS},}}+")
ROWS_AT_ONCE = 128


def rank_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """Content of a rank file, by default from the folder in ``TOKENIZER_DIR``; the driver reads it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids`` (array of int).

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored. A null
    text counts as empty and an empty text has no ids. An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(ranks)
        for part in slices(batches):
            ids = [token_ids(encoding, text.as_py()) for text in part["text"]]
            yield pa.record_batch({"doc_id": part["doc_id"], "ids": _lists(ids, pa.int32())})

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``, the raw bytes that ``ids`` stand for; they need not be valid UTF-8."""

    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = encoding_of(ranks)
        for ids in slices(columns):
            yield pa.array([encoding.decode_bytes(x.values.to_numpy().tolist()) if x.is_valid else None for x in ids], pa.binary())

    decoded.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return tokens.withColumn("decoded", F.arrow_udf(decoded, "binary")("ids"))


def slices(batches: Iterable, rows: int = ROWS_AT_ONCE) -> Iterator:
    """The batches in pieces of a few rows, so that little is held in memory beside them."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def encoding_of(ranks: bytes, special_tokens: Mapping[str, int] | None = None) -> tiktoken.Encoding:
    """The encoding of a rank file's content, made once per process."""
    return _encoding(ranks, tuple((special_tokens or {}).items()))


@functools.lru_cache(maxsize=4)
def _encoding(ranks: bytes, special_tokens: tuple) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=dict(special_tokens))


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text of any length; the encoding's special tokens are recognised in it."""
    allowed, parts, start = encoding.special_tokens_set, [], 0
    split = lambda x: [encoding.encode_to_numpy(block, allowed_special=allowed, disallowed_special=()) for block in blocks(x)]
    for run in LONG_SPACE.finditer(text):
        # White space is one match of the pattern, but its last character belongs to what follows.
        end = run.end() - (run.end() < len(text))
        parts += [*split(text[start : run.start()]), np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32)]
        start = end
    parts += split(text[start:])
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterable[str]:
    """``text`` in pieces of at least ``size`` characters that encode independently."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*arrays, np.zeros(0, np.int32)]).astype(np.int32), kind))
