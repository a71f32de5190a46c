"""Grouping spelling variants: words one edit apart, and the commonest word that each of them leads to.

Two words are near if one inserted, deleted or replaced character makes one of
them the other.  A word is cut into two chunks, and an edit leaves one of them
intact.  In the other word that chunk stands at the same place, or one place
further, by the difference of the lengths.  Many words share a chunk, so
the chunk that has the edit is cut in two again, and its intact half must stand
in the other word as well.  One word of a pair gives its chunks, the other all
parts of it that could be chunks of a word with at most one character more or
less; they meet in a join and are compared there.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideframe.session import cut_lineage

#: Letters of a word, after ASCII letters are lower-cased.
LETTERS = "[a-zÀ-ÿ]+"


def words_in(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``: a row for every run of letters in ``text``; ASCII letters are lower-cased."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def _intact(word: str, length: Column) -> Column:
    """What is left of a word of ``length`` when any quarter of it is edited: four hashes of what stands before and after.

    A longer or shorter ``word`` gives what it would share with such a word.
    """
    cuts = [F.floor(length * k / 4).cast("int") for k in range(5)]
    return F.explode(F.array(*(
        F.xxhash64(length, F.lit(k), F.left(word, cuts[k]), F.right(word, length - cuts[k + 1])) for k in range(4))))


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The different words in column ``word``, how often each occurs, and the commoner word it may be a variant of.

    Words of at least ``min_length`` characters that occur ``min_count`` times
    or more are kept: ``word``, ``n``, ``n_near`` (number of near words),
    ``form`` (the commonest near word, the first in code-point order of equally
    common ones, if it occurs at least ``ratio`` times as often) with its
    count ``form_n``, and ``root``, where following forms ends.  A word
    without a form is its own root.  Null and short words and other columns
    play no part; an empty table gives an empty result.
    """
    counts = cut_lineage(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                         .where(F.col("n") >= min_count))
    length = F.length("word")
    chunks = counts.select("word", _intact("word", length).alias("key"))
    grams = (counts.withColumn("length", F.explode(F.array(length - 1, length, length + 1)))
             .where(F.col("length") >= min_length)
             .select(F.col("word").alias("other"), F.col("n").alias("other_n"), _intact("word", F.col("length")).alias("key")))
    near = (chunks.join(grams, "key").where(F.levenshtein("word", "other", 1) == 1)
            .select("word", "other", "other_n").distinct()
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("most")))
    is_form = -F.col("most.col1") >= ratio * F.col("n")
    found = cut_lineage(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("most.other")).alias("form"),
        F.when(is_form, -F.col("most.col1")).alias("form_n")))
    return (found.join(_roots(found.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left")
            .withColumn("root", F.coalesce("root", "word")).select("word", "form", "root", "n", "n_near", "form_n"))


def _roots(links: DataFrame) -> DataFrame:
    """Where each ``word`` ends when its ``root`` is followed again and again; each round doubles the steps taken.

    Forms get commoner with every step, so there are no circles and few rounds.
    """
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = cut_lineage(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                        F.col("next").isNotNull().alias("moved")))
        links = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return links
