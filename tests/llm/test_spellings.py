import random
from collections import Counter

from salesmetrics.llm.spellings import variants, words_of


def near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(occurrences, min_length, min_count, times):
    """Every word compared with every other."""
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= min_length and n >= min_count}
    rows = {}
    for word, n in counts.items():
        partners = [w for w in counts if near(word, w)]
        form = min(partners, key=lambda w: (-counts[w], w), default=None)
        form = form if form and counts[form] >= times * n else None
        rows[word] = [form, word, n, len(partners), counts.get(form)]
    for word in rows:
        while form := rows[rows[word][1]][0]:
            rows[word][1] = form
    return {(word, *row) for word, row in rows.items()}


def test_variants_equal_the_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    occurrences = [None, ""] * 9
    for alphabet, length in (("ab", 5), ("abc", 4), ("aéÿ", 3), ("abcdefgh", 7)):
        for _ in range(60):
            word = "".join(rng.choices(alphabet, k=length + rng.randint(0, 2)))
            occurrences += [word] * int(5 ** rng.uniform(0, 4.5))
            at = rng.randrange(len(word))
            occurrences += [word[:at] + word[at + 1 :]] * rng.randint(1, 3)
    words = spark.createDataFrame([(w, 1) for w in occurrences], "word string, size int")
    for settings in ((3, 2, 3), (6, 1, 2)):
        assert {tuple(r) for r in variants(words, *settings).collect()} == plain_variants(occurrences, *settings)


def test_chains_end_at_their_last_form(spark):
    chain = ["aaaaaa", "aaaaab", "aaaabb", "aaabbb", "aabbbb", "abbbbb"]
    words = spark.createDataFrame([(w,) for k, w in enumerate(chain) for _ in range(2 * 3**k)], "word string")
    assert {(r.word, r.root) for r in variants(words, 6, 1, 3).collect()} == {(w, chain[-1]) for w in chain}


def test_words_of_texts(spark):
    texts = [(1, "Größe, ÉTÉ x2y"), (2, None), (3, ""), (1, "a×b")]
    documents = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, word string")
    assert Counter(tuple(r) for r in words_of(documents).collect()) == Counter([(1, "größe"), (1, "ÉtÉ"), (1, "x"), (1, "y"), (1, "a×b")])
    assert variants(words_of(documents.limit(0))).count() == 0
