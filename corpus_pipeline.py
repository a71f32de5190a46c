"""From raw documents to packed training sequences, in stages that are written and read again.

``run(spark, folder)`` applies the stages to the folder's ``documents`` table:

1. language: documents whose language cannot be told go;
2. quality: documents that break a quality rule go;
3. near duplicates: one document of each class stays, the one with the smallest id;
4. repeated passages: later occurrences are cut out of the texts;
5. packing: what is left is placed in sequences of at most 2048 tokens.

Each stage takes the session, the documents that its predecessor kept and the
folder, and all but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.llm import jaccard, language, packing, passages, quality
from wideframe.llm.staging import staged
from wideframe.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a language that the model, learned from the labelled ones among them, can tell."""
    found = language.identify(docs, language.fit_languages(docs))
    return found.where(F.col("lang_pred") != language.UNKNOWN).where("lang_score >= 0.5").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break none of the rules of the full policy."""
    entries = quality.ledger(docs.select(F.struct("*").alias("doc"), "text"))
    return entries.where(quality.passes(quality.POLICIES["full"])).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of near-duplicates; rows equal in id and text count once.

    Different texts under one id, or without an id, are documents of their own.
    """
    classes = staged(jaccard.document_classes(docs), "classes")
    others = staged(classes.where("key <> class_key").select("key").distinct(), "near-duplicates")
    kept = docs.withColumn("key", jaccard.document_key()).join(others, "key", "left_anti")
    repeated = classes.where("key = class_key").groupBy("key").count().where("count > 1")
    return (kept if repeated.isEmpty() else kept.dropDuplicates(["key"])).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages seen before; documents of which nothing is left go."""
    cut = passages.remove_repeats(docs).where(F.length(F.trim("text")) > 0)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A place in a training sequence for every token."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
