"""Raw file formats: CSV exports of the labelled and unlabelled tables, and Parquet staging.

CSV is read with an explicit schema -- never inferred, which would need an
extra pass over the data and can guess differently per file -- and then
handled like the Parquet tables.  Staging writes a DataFrame once and reads
it back, which cuts the lineage of an expensive feature plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wideframe.sources.tables import FEATURES


def raw_schema(labelled: bool, features: Sequence[str] = FEATURES, id_col: str = "id_code",
               timestamps: bool = True) -> T.StructType:
    fields = [T.StructField(id_col, T.StringType())]
    if labelled:
        fields.append(T.StructField("target", T.IntegerType()))
    fields += [T.StructField(c, T.DoubleType()) for c in features]
    if timestamps:
        fields += [T.StructField("snapshot_at", T.TimestampType()), T.StructField("loaded_at", T.TimestampType())]
    return T.StructType(fields)


def read_csv(spark: SparkSession, path: str, labelled: bool, features: Sequence[str] = FEATURES,
             id_col: str = "id_code", timestamps: bool = True) -> DataFrame:
    """Read a CSV export with a header row against the raw schema; malformed rows fail the read."""
    return (spark.read.option("header", True).option("mode", "FAILFAST")
            .schema(raw_schema(labelled, features, id_col, timestamps)).csv(path))


def stage(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet (optionally partitioned) and return the staged copy."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)
