"""Structured Streaming jobs over landing folders of raw rows.

Raw rows arrive as files in a landing folder, one file per landing batch in
``loaded_at`` order.  Each job reads the folder with the file stream source
and applies every micro-batch with ``foreachBatch`` to a table below
``state``, which is marked with the number of the batch; a restarted query
that is handed a batch again finds it applied and skips it, and a batch that
died half-way is simply written again.  Batches only append what they bring,
so the data written grows with the rows that land, however many batches there are.  Together with the stream's own
checkpoint (offsets) this neither loses nor double-counts rows, also if the
query goes on with another driver.

Late rows need no watermark: the state is keyed by id (or by day and id), so
a late row updates exactly the key it belongs to, however late it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wideframe.functions.columns import utc_date
from wideframe.operators import trees
from wideframe.sources.appended import AppendedRows
from wideframe.sources.current import as_feature_array, clean, latest_per_key
from wideframe.sources.newest import NewestRows
from wideframe.sources.tables import FEATURES


def raw_schema(labelled: bool) -> T.StructType:
    fields = [T.StructField("id_code", T.StringType())]
    if labelled:
        fields.append(T.StructField("target", T.IntegerType()))
    fields += [T.StructField(c, T.DoubleType()) for c in FEATURES]
    fields += [T.StructField("snapshot_at", T.TimestampType()), T.StructField("loaded_at", T.TimestampType())]
    return T.StructType(fields)


def landing_stream(spark: SparkSession, folder: str, labelled: bool, files_per_batch: int = 1) -> DataFrame:
    """A stream of raw rows from a landing folder, one file (landing batch) per trigger by default."""
    return (spark.readStream.schema(raw_schema(labelled)).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _drive(stream: DataFrame, checkpoint: str, table: AppendedRows | NewestRows,
           upsert: Callable[[DataFrame, int], None]) -> None:
    """Pass every batch of the available input to ``upsert`` that ``table`` is not yet marked with."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if table.mark is None or batch_id > table.mark:
            upsert(batch, batch_id)

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _flagged(stream: DataFrame, source: str) -> DataFrame:
    return stream.withColumn("source", F.lit(source))


def snapshot_increments(batch: DataFrame) -> DataFrame:
    """Rows and late rows of a batch by source, day, id and snapshot."""
    late = F.expr("loaded_at > snapshot_at + interval 24 hours")
    return batch.groupBy("source", utc_date("snapshot_at").alias("snapshot_date"), "id_code", "snapshot_at").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"))


def snapshot_counts_report(increments: DataFrame) -> DataFrame:
    """Per source and snapshot day: rows, distinct ids, late rows and exact repeats."""
    seen = increments.groupBy("source", "snapshot_date", "id_code", "snapshot_at").agg(
        F.sum("n").alias("n"), F.sum("late").alias("late"))
    return seen.groupBy("source", "snapshot_date").agg(
        F.sum("n").cast("long").alias("rows_landed"), F.countDistinct("id_code").cast("long").alias("distinct_ids"),
        F.sum("late").cast("long").alias("late_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeat_rows"))


def stream_snapshot_counts(spark: SparkSession, train_landing: str, test_landing: str, work: str) -> DataFrame:
    """Count landed rows per source and snapshot day from both landing streams."""
    stream = _flagged(landing_stream(spark, train_landing, True).select("id_code", "snapshot_at", "loaded_at"),
                      "train_rows").unionByName(
        _flagged(landing_stream(spark, test_landing, False).select("id_code", "snapshot_at", "loaded_at"),
                 "test_rows"))
    table = AppendedRows(spark, f"{work}/state")
    _drive(stream, f"{work}/checkpoint", table, lambda batch, batch_id: table.append(snapshot_increments(batch), batch_id))
    landed = table.read()
    return snapshot_counts_report(snapshot_increments(spark.createDataFrame([], stream.schema)) if landed is None else landed)


def _keyed_rows(stream: DataFrame, is_train: int) -> DataFrame:
    target = F.col("target") if is_train else F.lit(None).cast("int")
    return stream.select("id_code", F.lit(is_train).alias("is_train"), target.alias("target"), "snapshot_at",
                         "loaded_at", *[clean(c).alias(c) for c in FEATURES])


def stream_landing_dedup(spark: SparkSession, train_landing: str, test_landing: str, work: str) -> DataFrame:
    """Keep an upserted table holding the newest version of every id from both landing streams."""
    stream = _keyed_rows(landing_stream(spark, train_landing, True), 1).unionByName(
        _keyed_rows(landing_stream(spark, test_landing, False), 0))
    table = NewestRows(spark, f"{work}/state")
    _drive(stream, f"{work}/checkpoint", table, table.upsert)
    final = table.read()
    if final is None:
        final = spark.createDataFrame([], stream.schema)
    return final.select("id_code", F.col("is_train").cast("int"), F.col("target").cast("int"), "snapshot_at",
                        as_feature_array().alias("features"))


def newly_newest(batch: DataFrame, scored: DataFrame | None) -> DataFrame:
    """The newest row of each id in ``batch`` that is newer than all rows of the id in ``scored``."""
    newest = latest_per_key(batch, ["id_code"], "snapshot_at")
    if scored is None:
        return newest
    before = scored.select("id_code", F.col("snapshot_at").alias("_old"))
    return newest.join(before, (newest["id_code"] == before["id_code"]) & (newest["snapshot_at"] <= F.col("_old")), "left_anti")


def stream_score_test_rows(spark: SparkSession, test_landing: str, models: dict, work: str) -> DataFrame:
    """Score unlabelled rows as they land, keeping one up-to-date score per id."""
    feats = sorted({f for m in models.values() for f in m.features()}, key=FEATURES.index)
    stream = landing_stream(spark, test_landing, False).select(
        "id_code", "snapshot_at", *[clean(c).alias(c) for c in feats])
    table = AppendedRows(spark, f"{work}/state")

    def score(rows: DataFrame) -> DataFrame:
        return trees.forest_probability(rows, models, feats, ["id_code", "snapshot_at"], "prediction")

    _drive(stream, f"{work}/checkpoint", table,
           lambda batch, batch_id: table.append(score(newly_newest(batch, table.read())), batch_id))
    scores = table.read()
    if scores is None:
        scores = score(spark.createDataFrame([], stream.schema))
    return latest_per_key(scores, ["id_code"], "snapshot_at").select("id_code", "snapshot_at", "prediction")
