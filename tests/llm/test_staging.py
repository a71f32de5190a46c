"""Staged tables: what was shuffled for one does not stay on disk."""

from wideframe.llm.staging import CLEAN_UP, staged


def _shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName() for i in range(files.length()) if files.apply(i).getName().startswith("shuffle_")}


def test_staging_deletes_its_shuffle_files(spark):
    before = _shuffle_files(spark)
    numbers = staged(spark.range(10_000).selectExpr("id % 1000 k").groupBy("k").count(), "numbers")
    assert not _shuffle_files(spark) - before
    assert numbers.count() == 1000 and numbers.where("count <> 10").isEmpty()
    assert spark.conf.get(CLEAN_UP) == "false"
