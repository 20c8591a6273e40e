"""Rules that keep or reject documents by how their text is built."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmetrics.llm import boosting
from salesmetrics.llm.labelled import labelled_sample
from salesmetrics.llm.statistics import COUNTS, with_counts

# Each feature's direction: -1 where more of it can only lower the score.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols_per_char": -1, "repeated_lines": -1, "repeated_words": -1,
    "distinct_words": 0, "capitals_per_char": -1, "digits_per_char": 0, "marks_per_word": 0, "words_per_line": 0,
}


def judge(documents: DataFrame, labels: DataFrame, min_words: int = 10, max_repeat_percent: int = 20, min_score: float = 0.5, training_documents: int = 20_000) -> DataFrame:
    """Keeps documents that pass two fixed rules and that boosted trees score well.

    ``documents`` needs ``doc_id`` (long) and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (1 good, 0 bad); other columns are ignored. The trees learn the labels of up to
    ``training_documents`` documents from rates of the text's counts; scores never rise with
    more symbols, capitals or repetition. Without labels every score is one half.

    Returns a row per document: ``doc_id``, its counts, ``base_failed`` (fewer than
    ``min_words`` words, or more than ``max_repeat_percent`` percent of them repeated),
    ``score`` and ``kept``. A null text counts as empty and fails. An empty table gives no rows.
    """
    sample = labelled_sample(documents.select("doc_id", "text"), labels, "quality", training_documents)
    learnt = with_counts(sample, key="label").toPandas().to_numpy(np.float64)
    trees = boosting.fit(rates(learnt[:, 1:]), learnt[:, 0], np.array([*FEATURES.values()]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([batch[x].to_numpy() for x in COUNTS], axis=1).astype(np.float64)
            yield batch.append_column("score", pa.array(trees.predict(rates(rows))))

    counted = with_counts(documents)
    scored = counted.mapInArrow(score, T.StructType([*counted.schema, T.StructField("score", T.DoubleType())]))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))


def rates(counts: np.ndarray) -> np.ndarray:
    """The FEATURES of rows of COUNTS, which don't depend on the text's length but for the first."""
    count = dict(zip(COUNTS, counts.T))
    words, chars, lines = (np.maximum(count[x], 1) for x in ("n_words", "word_chars", "n_lines"))
    return np.stack([
        np.log1p(count["n_words"]), count["word_chars"] / words, count["n_symbols"] / chars, count["n_dup_lines"] / lines, count["n_repeat_words"] / words,
        count["n_distinct_words"] / words, count["n_capitals"] / chars, count["n_digits"] / chars, count["n_marks"] / words, words / lines,
    ], axis=1)
