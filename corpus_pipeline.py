"""Cleans and packs a corpus: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.llm import byte_bpe, packing, paragraphs, quality_classifier, secrets, simhash
from salesmetrics.llm.queries import held_out_fold
from salesmetrics.llm.tables import read_table
from salesmetrics.session import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out_fold())
    score = quality_classifier.scorer(docs, labels, quality_classifier.length_class())
    return docs.where(score >= quality_classifier.MIN_SCORE)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    copies = simhash.near_duplicates(docs, shingle_words=3, max_bits=2).where("doc_id != component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves passages that several documents share in the first of them only."""
    return with_length(paragraphs.without_passages(docs, paragraphs.shared_passages(docs)))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets by a mark."""
    found = secrets.with_secrets(docs, secrets.train(docs))
    return with_length(found.withColumn("text", secrets.redacted())).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assigns the documents' tokens to training sequences."""
    return packing.pack(docs, byte_bpe.rank_file(), capacity=1024)


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus from ``documents``; each stage's result is written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
