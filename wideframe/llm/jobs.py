"""Corpus jobs: each reads the tables of a folder and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.llm import (codes, jaccard, language, likelihood, packing, passages, pieces, quality, search, shards,
                           substrings, urls)
from wideframe.sources.tables import read_table


def pack_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """Class of near-duplicates of every document: 5-word shingles, similarity of 0.75 or more."""
    return jaccard.near_duplicates(read_table(spark, base, "documents"))


def remove_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Texts of all documents without passages that an earlier document or line has, and where those stood."""
    return passages.remove_repeats(read_table(spark, base, "documents")).select("doc_id", "text", "removed")


def judge_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measurements, failed rules and verdict of every document."""
    entries = quality.ledger(read_table(spark, base, "documents").select("doc_id", "text"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.POLICIES["basic"])).alias("base_failed"),
        quality.passes(quality.POLICIES["full"]).alias("kept"), "failed")


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, base, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    model = language.fit_languages(docs.where("not held_out"))
    return language.identify(docs, model).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


#: Which hosts and paths are allowed or blocked by hand.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judge_page_urls(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on the URL of every page, by rule or by the models learned from the rules."""
    pages = urls.judge_urls(read_table(spark, base, "pages").select("page_id", "url"), URL_RULES)
    return pages.select("page_id", "host", "path", "rule", "verdict", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth embedding with all others."""
    vectors = codes.valid_vectors(read_table(spark, base, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    vectors = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(256 * x.cast("double")).cast("double")))
    found = search.top_products(vectors.where("id % 50 = 0"), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long"))


def score_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document; a tenth of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return likelihood.score_texts(read_table(spark, base, "documents").withColumn("held_out", held_out))


def encode_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document, and the text that they spell."""
    return pieces.encode_texts(read_table(spark, base, "documents")).withColumn("text", pieces.decoded("ids"))


def shard_corpus(spark: SparkSession, base: str) -> DataFrame:
    """All documents as binary shards of shuffled 2048-token sequences."""
    return shards.training_shards(read_table(spark, base, "documents"), key=20_240_601)


def compress_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding as a code of eight entry numbers, with its error and that of all embeddings with its label."""
    vectors = read_table(spark, base, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    coded, books = codes.compress(vectors)
    code = F.array_join(F.transform("code", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    coded = coded.select(F.col("id").alias("vec_id"), code.alias("code"), "error", "label")
    of_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codes.fingerprint(books)).alias("codebooks_sha256"))


def remove_repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier document has: lengths and a digest."""
    docs = substrings.remove_repeated_strings(read_table(spark, base, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
