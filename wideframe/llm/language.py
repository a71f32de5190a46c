"""Language identification by words first, then by ever shorter character n-grams.

A word that the model knows is scored by its log frequency in each language.
An unseen word backs off: the longest n-grams of it that the model knows are
scored in its place.  A document's language has the highest sum over all of
its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")

#: Lengths of n-grams, and what a term is counted with where it was not seen.
GRAMS, SMOOTHING = (5, 4, 3, 2, 1), 0.1

#: Unseen words whose scores a worker remembers, and their greatest length.
MEMO_WORDS, MEMO_LETTERS = 50_000, 60

#: n-grams looked up together: text without spaces can be one very long word.
PIECE = 10_000


def letters_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    return _WORD.findall((text or "").lower())


def grams_of(word: str, n: int) -> Iterator[str]:
    """Character n-grams of a word with its borders marked; single letters without."""
    word = f"<{word}>" if n > 1 else word
    return (word[i:i + n] for i in range(len(word) - n + 1))


@dataclass
class LanguageModel:
    """Log frequencies: ``terms[0]`` of whole words, ``terms[n]`` of n-grams; a row of ``scores`` for each term."""

    languages: list[str]
    terms: dict[int, dict[str, int]]
    scores: np.ndarray
    _memo: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    def word(self, word: str) -> np.ndarray:
        """Score of a word in each language; zeros if nothing of it is known."""
        if (row := self.terms[0].get(word)) is not None:
            return self.scores[row]
        if (own := self._memo.get(word)) is None:
            own = np.zeros(len(self.languages))
            for n in GRAMS:
                known, grams = 0, grams_of(word, n)
                while rows := list(islice((r for g in grams if (r := self.terms[n].get(g)) is not None), PIECE)):
                    own += self.scores[rows].sum(axis=0)
                    known += len(rows)
                if known:
                    own /= known
                    break
            if len(word) <= MEMO_LETTERS and len(self._memo) < MEMO_WORDS:
                self._memo[word] = own
        return own

    def predict(self, text: str | None) -> tuple[str, float]:
        """The text's language and its probability; ``und`` and 0 without letters or without languages."""
        words = Counter(letters_of(text))
        if not words or not self.languages:
            return UNKNOWN, 0.0
        total = np.array(list(words.values())) @ np.stack([self.word(w) for w in words])
        weights = np.exp(total - total.max())
        return self.languages[int(weights.argmax())], float(weights.max() / weights.sum())


def fit_languages(docs: DataFrame, max_docs: int = 20_000, max_terms: int = 50_000) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of rows where neither is null.

    ``max_docs`` bounds the sample: about as many documents, drawn by a hash
    of their text, whole.  Of words and of each length of n-grams, the
    ``max_terms`` most frequent are kept, so the model has a fixed size.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    share = min(1.0, max_docs / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own: Counter = Counter()
            for text, lang in zip(batch["text"], batch["lang"]):
                own.update((lang, w) for w in letters_of(text))
            yield pd.DataFrame([(k, w, n) for (k, w), n in own.items()], columns=["lang", "word", "n"])

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own: Counter = Counter()
            for lang, word, n in batch.itertuples(index=False):
                own[lang, 0, word] += n
                for size in GRAMS:
                    for g in grams_of(word, size):
                        own[lang, size, g] += n
            yield pd.DataFrame([(*k, n) for k, n in own.items()], columns=["lang", "size", "term", "n"])

    counts = (sample.mapInPandas(words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
              .mapInPandas(grams, "lang string, size int, term string, n long")
              .groupBy("size", "term", "lang").agg(F.sum("n").alias("n"))
              .groupBy("size", "term").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"),
                                           F.sum("n").alias("n"))).persist()
    rows = [r for size in (0, *GRAMS) for r in  # the most frequent of each size: a fixed number
            counts.where(F.col("size") == size).orderBy(F.desc("n"), "term").limit(max_terms).collect()]
    counts.unpersist()
    languages = sorted({k for r in rows for k in r["by_lang"]})
    terms: dict[int, dict[str, int]] = {size: {} for size in (0, *GRAMS)}
    table = np.full((len(rows), len(languages)), SMOOTHING)
    sizes = np.array([r["size"] for r in rows])
    for k, r in enumerate(rows):
        terms[r["size"]][r["term"]] = k
        for lang, n in r["by_lang"].items():
            table[k, languages.index(lang)] += n
    for size in terms:
        if (own := sizes == size).any():
            table[own] = np.log(table[own] / table[own].sum(axis=0))
    return LanguageModel(languages, terms, table)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), from all of each text.

    The prediction is ``und`` with a score of 0 where the text is null or has
    no letters.  Columns of these names are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by `max_terms`

    @F.pandas_udf("struct<lang:string,score:double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    found = docs.drop("lang_pred", "lang_score").withColumn("lang_score", predict("text"))
    return found.withColumn("lang_pred", F.col("lang_score.lang")).withColumn("lang_score", F.col("lang_score.score"))
