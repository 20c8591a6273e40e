"""Labelled documents to train small models from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """The documents with a label of 0 or 1, up to ``most`` of them, chosen by a hash of their id.

    Adds the label as ``label``. Other labels, null included, are left out.
    """
    chosen = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.join(F.broadcast(chosen), "doc_id")
