import hashlib
import random

import pytest
from conftest import data_dir
from salesmetrics.llm.queries import word_token_digests
from salesmetrics.llm.word_bpe import decode, encode, encoder_of, vocabulary_file
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(vocabulary_file())


def ids_of(library, text):
    return b"".join(i.to_bytes(4, "little") for i in library.encode(text, add_special_tokens=False).ids)


def test_ids_equal_those_of_the_library(library):
    encoder, rng = encoder_of(vocabulary_file()), random.Random(4)
    alphabets = ["ab", "aehinrt", "abcdefghijklmnopqrstuvwxyz", "é ß'sdmREVll", "\n .!'<|>endoftx", "aA1́éΣς", "漢字かな  "]
    for _ in range(20_000):
        text = "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 40)))
        assert encoder.encode(text) == ids_of(library, text), text


def test_every_character_is_split_as_in_the_library(library):
    encoder = encoder_of(vocabulary_file())
    for code in [*range(0x3000), *range(0x3000, 0xD800, 7), *range(0xE000, 0x20000, 7)]:
        text = f"Ab{chr(code)}cD1{chr(code)}{chr(code)} e"
        assert encoder.encode(text) == ids_of(library, text), hex(code)


@pytest.mark.parametrize("text", ["a" * 1_500_000, " " * 3_000_000 + "x", "ab!\n" * 500_000, "x<|endoftext|>Y<|startoftext|>", "<|endoftext|>" * 3])
def test_very_long_texts_and_special_tokens(library, text):
    assert encoder_of(vocabulary_file()).encode(text) == ids_of(library, text)


def test_encode_and_decode_tables(spark, library):
    vocabulary = vocabulary_file()
    rows = [(1, None), (2, ""), (3, " \n"), (4, "Any text, <|endoftext|> even this"), (4, "Any text, <|endoftext|> even this"), (None, "x")]
    documents = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, ids int")
    found = decode(encode(documents, vocabulary), vocabulary).collect()
    assert sorted((r.doc_id or 0, bytes(r.ids)) for r in found) == sorted((i or 0, ids_of(library, t or "")) for i, t in rows)
    assert all(r.decoded == library.decode(memoryview(bytes(r.ids)).cast("I").tolist(), skip_special_tokens=False) for r in found)
    assert encode(documents.limit(0), vocabulary).count() == 0


def test_stored_documents(spark, library):
    folder = data_dir("odd")
    expected = set()
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.add((doc_id, len(ids), hashlib.sha256(ids_of(library, text or "")).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert {tuple(r) for r in word_token_digests(spark, folder).collect()} == expected
