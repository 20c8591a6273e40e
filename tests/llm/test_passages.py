import random

from pyspark.sql import functions as F

from salesmetrics.llm.paragraphs import LINES, _lines, _similar, shared_passages, without_passages


def prose(rng, words):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "und", "sa", "re"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_shared_passages_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(5)
    passages = [prose(rng, 60) for _ in range(20)]
    rows, holders = [], {}
    for i in range(200):
        text = "\n".join(prose(rng, 50) for _ in range(3))
        if i < 80:  # inside a longer paragraph, from the 21st document on as a copy
            words, at = text.split(" "), rng.randint(5, 40)
            text = " ".join([*words[:at], passages[i % 20], *words[at:]])
            holders[i] = i % 20
        rows.append((i, text))
    near = rows[150][1].split(" ")
    near[70] = "changed"
    rows += [(300, " ".join(near)), (301, None), (302, ""), (303, "short line\n" * 5), (304, rows[160][1])]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, start string")
    found = shared_passages(documents).collect()
    assert {r.doc_id for r in found if r.removed} == set(range(20, 80)) | {300, 304}
    assert {r.doc_id for r in found if not r.removed} == set(range(20)) | {150, 160}
    rest = {r.doc_id: r.text for r in without_passages(documents, shared_passages(documents)).collect()}
    assert set(rest) == {i for i, _ in rows} - {300, 304}  # nothing but copies and near copies
    texts = dict(rows)
    assert all(rest[i] == texts[i] for i in rest if i < 20 or 80 <= i < 300 or i in (301, 302, 303))
    left = [len(set(passages[k].split()) & set(rest[i].split())) / len(set(passages[k].split())) for i, k in holders.items() if i >= 20]
    assert sum(left) / len(left) < 0.6


def test_passages_of_short_lines_are_cut_to_the_word(spark):
    rng = random.Random(3)
    rows, own = [], []
    for words in (1, 4, 10, 19):
        passage = "\n".join(prose(rng, words) for _ in range(-(-20 // words)))
        for _ in range(2):
            own.append((f"{prose(rng, 30)} before", f"after {prose(rng, 30)}"))
            rows.append((len(rows), f"{own[-1][0]}1{len(rows)}\n{passage}\n2{len(rows)}{own[-1][1]}"))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = shared_passages(documents)
    assert sorted((r.doc_id, r.words, r.removed, r.first_doc_id) for r in found.collect()) == [(i, (20, 20, 20, 38)[i // 2], i % 2 == 1, i - i % 2) for i in range(8)]
    rest = {r.doc_id: r.text for r in without_passages(documents, found).collect()}
    assert all(rest[i] == (f"{own[i][0]}1{i}\n\n2{i}{own[i][1]}" if i % 2 else text) for i, text in rows)


def test_repeats_in_one_document_and_empty_tables(spark):
    line = prose(random.Random(1), 40)
    assert shared_passages(spark.createDataFrame([(1, f"{line}\n{line}")], "doc_id long, text string")).count() == 0
    assert shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_copies_of_paragraphs_are_linked_without_gaps(spark):
    rng, rows = random.Random(8), []
    template = prose(rng, 120).split(" ")

    def changed(words, places):
        return [f"new{rng.random()}" if i in places else w for i, w in enumerate(words)]

    # Pairs that differ in one word, among 150 paragraphs of a template that are no copies of each other.
    for i in range(75):
        words = changed(template, set(rng.sample(range(120), 12)))
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(changed(words, {60})))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, t in rows for w in [t.split(" ")]}
    similar = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert len(similar) >= 75
    whole = {r.doc_id for r in shared_passages(documents).collect() if r.removed and r.words == 120}
    assert len(whole & {b for _, b in similar}) >= 0.9 * len({b for _, b in similar})
    pair = spark.createDataFrame(rows[:2], "doc_id long, text string")
    assert sorted((r.doc_id, r.words, r.removed, r.first_doc_id) for r in shared_passages(pair).collect()) == [(0, 120, False, 0), (1, 120, True, 0)]


def test_no_link_is_lost_in_a_crowded_bucket(spark):
    rng, rows = random.Random(4), []
    for i in range(60):
        words = prose(rng, 80).split(" ")
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:-1], "changed"]))]
    documents = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", F.col("text").cast("binary").alias("text"))
    # All paragraphs get the same bands, as very common ones may have.
    lines = documents.mapInArrow(lambda batches: _lines(batches, 20), LINES).withColumn("bands", F.expr("transform(sequence(1, 7), x -> bigint(x))")).localCheckpoint()
    holder = {r.piece: r.doc_id for r in lines.collect()}
    links = {tuple(sorted((holder[r.a], holder[r.b]))) for r in _similar(documents, lines, 0.8).collect()}
    assert links == {(2 * i, 2 * i + 1) for i in range(60)}


def test_cutting_keeps_other_characters_and_needs_no_python(spark):
    text = "é one ü two 漢 three"
    at = [len(text[: text.index(x)].encode()) for x in ("one", "two")]
    documents = spark.range(3).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2, text).alias("text"))
    passages = spark.range(2).select(F.lit(1).alias("doc_id"), F.when(F.col("id") == 0, at[0]).otherwise(at[1]).cast("long").alias("start"), F.lit(True).alias("removed"))
    rest = without_passages(documents, passages.withColumn("end", F.col("start") + 3))
    assert {tuple(r) for r in rest.collect()} == {(0, text), (1, "é  ü  漢 three"), (2, None)}
    assert "EvalPython" not in rest._jdf.queryExecution().executedPlan().toString()
