"""Word-level BPE token ids by dynamic programming over the prefixes of each word.

Every prefix of a word has one BPE encoding, and the encodings of a word's prefixes extend one
another. So it is enough to know the last token of each prefix: the one that an automaton finds
ending there and that BPE would leave beside the last token of what precedes it. Walking back
over these last tokens gives the ids, in time linear in the word however long it is.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmetrics.llm.byte_bpe import slices

# Texts without these are normalised, lower-cased and split here; the library does it for others, slower.
UNUSUAL = re.compile(r"[^\x00-\x1B\x20-ſ‐-‧€]")
LETTERS, NUMBERS = "a-zªµºß-öø-ſ", "0-9²³¹¼-¾"
WORD = re.compile(rf"[{LETTERS}]+|'(?:[stmd]|re|ve|ll)|[{NUMBERS}]|[^\s{LETTERS}{NUMBERS}]+")
SPACE = re.compile(r"\s")
BLOCK_CHARS = 1 << 20
WORDS_KEPT = 200_000
ENDING = 1 << 16  # added to the character that ends a word
NEVER = 1 << 62


def vocabulary_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file, by default from the folder in ``TOKENIZER_DIR``; the driver reads it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers.

    The ids are those of the ``tokenizers`` library without added special tokens; the special
    tokens' own strings are recognised in the text. ``documents`` needs ``doc_id`` (long) and
    ``text``; other columns are ignored. A null text counts as empty and an empty text has no
    ids. An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary)
        for part in slices(batches):
            yield pa.record_batch({"doc_id": part["doc_id"], "ids": pa.array([encoder.encode(x.as_py()) for x in part["text"]], pa.binary())})

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "doc_id long, ids binary")


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``decoded``: the tokens that ``ids`` stand for, separated by spaces, as the vocabulary spells them."""

    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelling = spelling_of(vocabulary)
        for ids in slices(columns):
            yield pa.array([" ".join(map(spelling.__getitem__, memoryview(x.as_py()).cast("I"))) if x.is_valid else None for x in ids], pa.string())

    decoded.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return tokens.withColumn("decoded", F.arrow_udf(decoded, "string")("ids"))


@functools.lru_cache(maxsize=2)
def spelling_of(vocabulary: str) -> dict[int, str]:
    """The tokens of a tokenizer file's content by id."""
    model = json.loads(vocabulary)
    return {i: token for token, i in model["model"]["vocab"].items()} | {x["id"]: x["content"] for x in model["added_tokens"]}


@functools.lru_cache(maxsize=2)
def encoder_of(vocabulary: str) -> Encoder:
    """The encoder of a tokenizer file's content, made once per process."""
    return Encoder(vocabulary)


class Encoder:
    """Encodes texts with the merges of a tokenizer file whose words end in a suffix of their own."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        self.library = Tokenizer.from_str(vocabulary)
        self.special = {x["content"]: x["id"].to_bytes(4, "little") for x in model["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        ids, self.suffix = model["model"]["vocab"], model["model"]["end_of_word_suffix"]
        self.rank, self.parts = {}, {}
        for rank, (left, right) in enumerate(model["model"]["merges"]):
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            self.parts[ids[left + right]] = (*pair, rank)
        self.byte_marks = byte_marks()
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if token not in self.special:
                symbols = self.symbols(token)
                self.automaton.add_word(symbols, (len(symbols), i))
        self.automaton.make_automaton()
        self.edges, self.beside, self.words = {}, {}, KnownWords(self)

    def symbols(self, token: str) -> str:
        """``token`` with its end-of-word suffix drawn into its last character."""
        body = token.removesuffix(self.suffix)
        return body if body == token else body[:-1] + chr(ord(body[-1]) + ENDING)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, four bytes each."""
        ids, start = [], 0
        for match in self.special_pattern.finditer(text):
            ids += [*self.plain(text[start : match.start()]), self.special[match[0]]]
            start = match.end()
        return b"".join([*ids, *self.plain(text[start:])])

    def plain(self, text: str) -> Iterator[bytes]:
        """Ids of the words of a text without special tokens."""
        for block in blocks(text):
            if UNUSUAL.search(block):
                split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(block))
                yield from (self.word(marks) for marks, _ in split)
            else:
                if len(self.words) > WORDS_KEPT:
                    self.words.clear()
                yield from map(self.words.__getitem__, WORD.findall(block.lower()))

    def word(self, marks: str) -> bytes:
        """Ids of one word, given as the characters that stand for its bytes."""
        last = [(0, -1)] * len(marks)  # length and id of the last token of each prefix
        for end, (length, token) in self.automaton.iter(marks[:-1] + chr(ord(marks[-1]) + ENDING)):
            if not last[end][0] and (length > end or self.stay_apart(last[end - length][1], token)):
                last[end] = length, token
        ids, end = [], len(marks) - 1
        while end >= 0:
            length, token = last[end]
            ids.append(token.to_bytes(4, "little"))
            end -= length
        return b"".join(reversed(ids))

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens as they are when they stand side by side.

        It does unless some part at the end of ``left`` and some part at the start of ``right``
        merge before either is merged into its own token; of equal pairs the first merges first.
        """
        if (known := self.beside.get((left, right))) is None:
            if len(self.beside) > WORDS_KEPT:
                self.beside.clear()
            known = self.beside[left, right] = not any(
                self.rank.get((a, b), NEVER) < a_ends and self.rank.get((a, b), NEVER) <= b_ends
                for a, a_ends in self.edge(left, 1)
                for b, b_ends in self.edge(right, 0)
            )
        return known

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts at one side of a token, from the whole inwards, each with the rank of the merge that ends it."""
        if (found := self.edges.get((token, side))) is None:
            found, part, ends = [], token, NEVER - 1
            while True:
                found.append((part, ends))
                if part not in self.parts:
                    break
                ends, part = self.parts[part][2], self.parts[part][side]
            self.edges[token, side] = found
        return found


class KnownWords(dict):
    """The ids of words met before, filled as they are asked for."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.encoder.word("".join(map(self.encoder.byte_marks.__getitem__, word.encode())))
        return ids


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """``text`` in pieces of at least ``size`` characters, cut before white space, which no token crosses."""
    start = 0
    while len(text) - start > size and (space := SPACE.search(text, start + size)):
        yield text[start : space.start()]
        start = space.start()
    yield text[start:]


def byte_marks() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(x if x in printable else next(others)) for x in range(256)]
