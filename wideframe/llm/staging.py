"""Written intermediate tables: results that are read more than once, or that must outlive an executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from wideframe.session import checkpoint_root

#: Makes Spark delete the shuffle files of a query when the query ends, not when the driver happens to collect garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below ``spark.checkpoint.dir`` and read back.

    Every executor can read the table, so a lost executor costs no more than
    its running tasks.  Each call writes a folder of its own.  What was
    shuffled for the table is deleted at once, so that a job of many passes
    needs no more disk than its largest pass.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/llm-staged/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete a table that :func:`staged` wrote in this run and that nothing reads any more."""
    spark = table.sparkSession
    folders = {f.rpartition("/")[0] for f in table.inputFiles()}
    for folder in folders:
        if "/llm-staged/" in folder:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
