import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmetrics.llm import byte_bpe, packing, vector_search


@pytest.mark.parametrize("block", [50, 4096])
def test_top_k_equals_brute_force_with_ties_and_odd_rows(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", block)
    rng = np.random.default_rng(1)
    vectors = {i * 3: rng.integers(-200, 200, 16).tolist() for i in range(900)}
    vectors |= {5000 + i: vectors[0] for i in range(20)}
    odd = [(9001, None, "x"), (9002, [1, None], "x"), (9003, [4, 5], "x"), (9004, [1, 2], "x")]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()] + odd, "vec_id long, vector array<long>, score string")
    got = [tuple(r) for r in vector_search.top_k(table, table.where("vec_id % 9 = 0 or vec_id > 9000"), 5).collect()]
    want = [(9003, 1, 9004, 14), (9004, 1, 9003, 14)]
    for q in (i for i in vectors if i % 9 == 0):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    assert sorted(got) == sorted(want)
    assert vector_search.top_k(table.limit(0), table.limit(0), 5).count() == 0


def test_few_exact_vectors_are_read():
    class Counted:
        read = 0

        def __getitem__(self, rows):
            self.read += len(rows)
            return vectors[rows]

    rng = np.random.default_rng(2)
    vectors, queries, counted = np.floor(rng.normal(0, 60, (4096, 64))), np.floor(rng.normal(0, 60, (100, 64))), Counted()
    upper = vector_search.upper_bounds(*vector_search.approximate(vectors), queries)
    assert (upper >= queries @ vectors.T).all()
    for query, bounds in zip(queries, upper):
        best = vector_search.read(bounds, counted, query, np.arange(4096), 5)
        assert best[:, 1].tolist() == sorted(vectors @ query, reverse=True)[:5]
    assert counted.read < 100 * 4096 / 50


TEXTS = ["", "Hello  world!", "it's é　 日本語 😀 \t\n x", "<|endoftext|> a<|endoftext|>", "a" * 5000, "word " * 30_000 + " \x1c b  c", None, "twice", "twice"]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_ids_equal_the_library_and_decode_to_the_text(texts):
    ranks = byte_bpe.rank_file()
    encoding = byte_bpe.encoding_of(ranks)
    rows = byte_bpe.decode(byte_bpe.encode(texts, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == encoding.encode_ordinary(text) and bytes(row.decoded) == text.encode()


def test_long_texts_encode_alike_in_blocks():
    encoding = byte_bpe.encoding_of(byte_bpe.rank_file())
    text = "".join(TEXTS[1:4]) * 40
    assert len(list(byte_bpe.blocks(text, 50))) > 10
    assert [i for x in byte_bpe.blocks(text, 50) for i in encoding.encode_ordinary(x)] == encoding.encode_ordinary(text)


def test_every_token_has_one_place(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(texts, byte_bpe.rank_file(), capacity=256).collect()
    for doc_id, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [i for p in own for i in np.frombuffer(p.ids, "<u4").tolist()] == ids
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist() and {p.doc_tokens for p in own} == {len(ids)}
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist() and sum(places[-1]) <= 256


def test_costs_are_balanced_and_little_is_padded():
    rng = np.random.default_rng(3)
    documents = [(i, np.ones(n, "<u4")) for i, n in enumerate(rng.integers(1, 900, 2000))]
    pieces, used = packing.place(documents, 1024, 0)
    rows = pieces.to_pydict()
    cost = np.zeros(used)
    np.add.at(cost, rows["sequence_id"], [packing.attention_cost(n, 1024) for n in rows["length"]])
    assert used * 1024 - sum(rows["length"]) < 1024
    assert np.percentile(cost, 95) < 1.5 * np.percentile(cost, 5)


@pytest.mark.parametrize("space", [" ", "\n", " \n\t "])
@pytest.mark.parametrize("after", ["", "word", "!"])
def test_millions_of_white_space_characters(space, after):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "begin" + space * (3_000_000 // len(space)) + after
    found = byte_bpe.token_ids(byte_bpe.encoding_of(byte_bpe.rank_file()), text)
    assert found.tolist() == library.encode(text, add_special_tokens=False).ids
