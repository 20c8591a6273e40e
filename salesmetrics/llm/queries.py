"""The corpus operators applied to whole stored tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.llm import byte_bpe, filter_audit, packing, paragraphs, quality_classifier, quality_rules, secrets, simhash, vector_search, warc, word_bpe
from salesmetrics.llm.tables import read_table
from salesmetrics.session import new_work_dir


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near copies."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    judged = quality_rules.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def held_out_fold() -> Column:
    """Whether a document belongs to the fifth that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score from a model that never saw the held-out fifth of the labels."""
    labels = read_table(spark, folder, "labels").where(~held_out_fold())
    scored = quality_classifier.classify(read_table(spark, folder, "documents"), labels, quality_classifier.length_class())
    return scored.select("doc_id", held_out_fold().alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth, by inner product of components in 256ths."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.expr("transform(embedding, x -> double(x))").alias("vector"))
    finite = vectors.where("not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    whole = finite.select("vec_id", F.expr("transform(vector, x -> floor(256 * x))").alias("vector"))
    return vector_search.top_k(whole, whole.where("vec_id % 50 = 0"), k=5)


def token_id_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = byte_bpe.rank_file()
    tokens = byte_bpe.decode(byte_bpe.encode(read_table(spark, folder, "documents"), ranks), ranks)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from normalised web archives."""
    work = new_work_dir(spark, "web-archives")
    warc.write_streams(warc.page_records(read_table(spark, folder, "pages")), f"{work}/streams")
    warc.normalise(spark, f"{work}/streams", f"{work}/normalised")
    return warc.pages_of(warc.read_records(spark, f"{work}/normalised")).drop("payload")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document goes in training sequences of 1024 tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), byte_bpe.rank_file(), capacity=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stand in more than one document, and which of them to remove."""
    return paragraphs.shared_passages(read_table(spark, folder, "documents"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts of the known formats, their digest, and all spans."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.with_secrets(documents, secrets.train(documents))
    known = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    base = listed(F.filter("secrets", lambda x: x["kind"] != "random"))
    return found.select("doc_id", known("assign"), known("access"), known("hex"), F.sha2(base.cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from the documents, per language, in every order of the filters."""
    return filter_audit.audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def word_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's word-level token ids and of the text that they decode to."""
    vocabulary = word_bpe.vocabulary_file()
    tokens = word_bpe.decode(word_bpe.encode(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return tokens.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
