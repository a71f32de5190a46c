"""Rows that are appended batch by batch, each batch once.

A batch is written to a folder of its own and never again.  A keyed table of
one short row for each batch says which of them count, so a batch that was
stopped half-way is never read, and one that comes again is known by its mark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wideframe.sources.keyed import KeyedTable


class AppendedRows:
    """Rows in ``folder``; one job may write at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._batches = KeyedTable(spark, folder, key="batch", parts=1)

    @property
    def mark(self):
        """What the last batch was marked with; None for a new table."""
        return self._batches.mark

    def append(self, rows: DataFrame, mark) -> None:
        """Take in a batch.  Its rows count from the moment its mark is set."""
        batch = uuid.uuid4().hex
        rows.write.parquet(f"{self.folder}/rows/{batch}")
        self._batches.upsert(self.spark.createDataFrame([(batch,)], "batch string"),
                             lambda held, new: new if held is None else held.select("batch").unionByName(new), mark)

    def read(self) -> DataFrame | None:
        """All rows so far; None before the first batch."""
        batches = self._batches.read()
        if batches is None:
            return None
        return self.spark.read.parquet(*[f"{self.folder}/rows/{r['batch']}" for r in batches.collect()])
