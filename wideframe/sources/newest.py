"""The newest version of every id, kept up to date batch by batch.

Wide rows are written once, with the batch that they came in.  A keyed table
of a few narrow columns says which batch holds the newest version of each id,
and only that table is rewritten by later batches.  So the data written grows
with the rows that arrive, not with the rows held times the number of batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.sources.current import latest_per_key
from wideframe.sources.keyed import KeyedTable


def _merge(held: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Later snapshots win, equal ones leave the held version; seen snapshots accumulate."""
    both = batch.withColumn("held", F.lit(0))
    if held is not None:
        both = held.withColumn("held", F.lit(1)).unionByName(both)
    return both.groupBy("id_code").agg(
        F.max(F.struct("snapshot_at", "held", "batch")).alias("newest"),
        F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen")).select(
        "id_code", "newest.snapshot_at", "newest.batch", "seen")


class NewestRows:
    """Rows with ``id_code`` and ``snapshot_at`` in ``folder``, one for each id; one job may write at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._index = KeyedTable(spark, folder)

    @property
    def mark(self):
        """What the last upsert was marked with; None for a new table."""
        return self._index.mark

    def upsert(self, rows: DataFrame, mark) -> None:
        """Take in a batch.  Its rows count from the moment its mark is set; what a stopped upsert wrote is never read."""
        batch = uuid.uuid4().int >> 65
        latest_per_key(rows, ["id_code"], "snapshot_at").write.parquet(f"{self.folder}/rows/batch={batch}")
        versions = rows.select("id_code", "snapshot_at", F.lit(batch).cast("long").alias("batch"),
                               F.array("snapshot_at").alias("seen"))
        self._index.upsert(versions, _merge, mark)

    def read(self) -> DataFrame | None:
        """The newest row of every id and ``versions``, how many snapshots of it have come; None where there are no rows."""
        index = self._index.read()
        if index is None:
            return None
        batches = [r[0] for r in index.select("batch").distinct().collect()]  # no more than there were upserts
        rows = self.spark.read.option("basePath", f"{self.folder}/rows").parquet(
            *[f"{self.folder}/rows/batch={b}" for b in batches])
        newest = index.select("id_code", "batch", F.size("seen").alias("versions"))
        return rows.withColumn("batch", F.col("batch").cast("long")).join(newest, ["id_code", "batch"]).drop("batch")
