"""TF-IDF term weights of a text column.

Tokens are maximal runs of two or more letters, digits or underscores of any
script, after Unicode lower-casing.  ``weight = count * (ln((1 + n) / (1 + df))
+ 1)``, L2-normalised per document; ``n`` counts all rows.  Documents are
tokenised whole.  Texts are dealt out by document before they are taken apart,
so terms are counted and weights normalised where the document is.  Document
frequencies of common terms are broadcast back to the documents, so that the
rows of such a term never meet in one task; only rare terms are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wideframe.session import shuffle_partitions

#: Terms in at least this share of the documents are broadcast.  Their number is at most the
#: mean number of distinct terms of a document divided by the share, however many documents there are.
COMMON_SHARE = 0.001

TOKEN = r"[\p{L}\p{N}_]{2,}"


def tokens(text) -> F.Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)


def tfidf(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, term, weight`` for every document and distinct term it contains."""
    n, parts = docs.count(), shuffle_partitions(docs.sparkSession)
    terms = docs.select(id_col, text_col).repartition(parts, id_col).select(
        id_col, F.explode(tokens(F.col(text_col))).alias("term"))
    tf = terms.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    is_common = F.col("df") >= COMMON_SHARE * n
    common = F.broadcast(dfreq.where(is_common))
    rare = tf.join(common, "term", "left_anti").join(dfreq.where(~is_common), "term")
    columns = [id_col, "term", "tf", "df"]
    w = tf.join(common, "term").select(columns).union(rare.select(columns).repartition(parts, id_col)).where(
        F.col(id_col).isNotNull()).withColumn("raw", F.col("tf") * (F.log((1.0 + n) / (1.0 + F.col("df"))) + 1.0))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(id_col)))
    return w.select(id_col, "term", (F.col("raw") / norm).alias("weight"))
