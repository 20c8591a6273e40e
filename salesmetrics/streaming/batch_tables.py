"""Streams that publish a whole table after every micro-batch."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmetrics.sources import files


class BatchTables:
    """``foreachBatch`` handler that writes each batch's table below ``root`` as ``batch_id=N``.

    ``make`` turns the batch and its id into the table. A batch that is run again after a
    restart writes the same table again. The newest ``keep`` tables of this run stay, older ones
    that it wrote are removed; with ``keep=None`` all stay.
    """

    def __init__(self, root: str, make: Callable[[DataFrame, int], DataFrame], keep: int | None = 3):
        self.root, self.make, self.keep = root, make, keep
        self._written: list[int] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # Runs the whole batch once, so that its state is committed whatever ``make`` reads.
            batch.count()
            self.make(batch, batch_id).write.mode("overwrite").parquet(batch_path(self.root, batch_id))
        finally:
            batch.unpersist()
        self._written.append(batch_id)
        while self.keep and len(self._written) > self.keep:
            files.remove_tree(batch.sparkSession, batch_path(self.root, self._written.pop(0)))


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def newest_batch(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The table of the newest finished batch, or of the newest one below ``before``; null if there is none."""
    names = [n for n in files.list_names(spark, root) if n.startswith("batch_id=")] if files.exists(spark, root) else []
    ids = sorted(i for n in names if (i := int(n.removeprefix("batch_id="))) < (before if before is not None else i + 1))
    finished = [i for i in ids if files.exists(spark, f"{batch_path(root, i)}/_SUCCESS")]
    return spark.read.parquet(batch_path(root, finished[-1])) if finished else None


def run_to_end(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], output_mode: str) -> None:
    """Hands all that the sources hold now to ``handler``, batch by batch, going on from ``checkpoint``."""
    query = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler).trigger(availableNow=True).start()
    query.awaitTermination()
