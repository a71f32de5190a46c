"""Probability of whole texts under a subword model that weighs all segmentations.

A word can be cut into vocabulary pieces in many ways.  Its probability is the
sum over all of them, found by a forward recursion over its characters in log
space.  The pieces come from an existing vocabulary file.  Its scores are
merge ranks, which give the first weights; one pass of expectation and
maximisation over all training words turns them into probabilities.

Each different word is scored once, in a table of words with their counts.
Documents then look their words up: very frequent words in a broadcast table,
whose size is bounded by their share of all words, and the others in a join.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideframe.llm.staging import staged
from wideframe.llm.words import run_hashes, words_of

#: Words with at least this share of all words are broadcast: there are no more than 2**20 of them.
FREQUENT_SHARE = 2.0**-20

#: Words counted by a task before it passes its counts on.
TASK_WORDS = 500_000


def default_vocabulary() -> str:
    """Path of the piece vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Lattice:
    """Segmentations of words into pieces; ``weights`` has the log probability of each piece."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.begun: dict[str, float | None] = {p[:k]: None for p in weights for k in range(1, len(p))} | weights
        self.rare = min(weights.values()) - math.log(256)  # for each byte of a character that no piece has

    @staticmethod
    def from_vocabulary(path: str) -> Lattice:
        """Pieces of the file, each with the frequency that Zipf's law gives its rank."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {model.id_to_piece(i).lower(): None for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        total = math.log(sum(1 / k for k in range(10, len(pieces) + 10)))
        return Lattice({p: -math.log(k) - total for k, p in enumerate(pieces, 10)})

    def edges(self, word: str) -> list[list[tuple[int, float]]]:
        """For each end, the starts of pieces that end there, with their weights."""
        begun, size = self.begun, len(word)
        out: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for start, character in enumerate(word):
            if begun.get(character) is None:
                out[start + 1].append((start, self.rare * len(character.encode("utf-8", "surrogatepass"))))
            for end in range(start + 1, size + 1):
                w = begun.get(word[start:end], False)
                if w is False:  # no piece begins like this
                    break
                if w is not None:
                    out[end].append((start, w))
        return out

    def forward(self, edges: list[list[tuple[int, float]]]) -> list[float]:
        """Log probability of all segmentations of each beginning of the word."""
        sums = [0.0]
        for own in edges[1:]:
            terms = [sums[start] + w for start, w in own]
            most = max(terms)
            sums.append(most if len(terms) == 1 else most + math.log(sum([math.exp(t - most) for t in terms])))
        return sums

    def score(self, word: str) -> float:
        """Log probability of a word; ``▁`` stands for the space before it."""
        return self.forward(self.edges("▁" + word))[-1]

    def expect(self, word: str, times: float, into: dict[str, float]) -> None:
        """Add how often each piece is expected in ``times`` occurrences of the word."""
        word = "▁" + word
        edges = self.edges(word)
        sums = self.forward(edges)
        share = [0.0] * len(sums)
        share[-1] = times
        for end in range(len(word), 0, -1):
            if share[end] > 0:
                for start, w in edges[end]:
                    part = share[end] * math.exp(sums[start] + w - sums[end])
                    share[start] += part
                    into[word[start:end]] += part


def _count_words(docs: DataFrame) -> DataFrame:
    """Each different word with its count in training documents and in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        train, held = Counter(), Counter()

        def rows() -> pa.RecordBatch:
            words = list(train.keys() | held.keys())
            n = [train[w] for w in words]
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array(n, pa.int64()), pa.array([k + held[w] for k, w in zip(n, words)], pa.int64())],
                names=["word", "n", "n_all"])

        for batch in batches:
            for text, held_out in zip(batch.column(0), batch.column(1).to_pylist()):
                (held if held_out else train).update(words_of(text.as_py()))
            if len(train) + len(held) > TASK_WORDS:
                yield rows()
                train.clear()
                held.clear()
        if train or held:
            yield rows()

    return (docs.select("text", "held_out").mapInArrow(count, "word binary, n long, n_all long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all")))


def _refit(lattice: Lattice, words: DataFrame) -> Lattice:
    """Weights after one pass of expectation and maximisation over all training words."""
    spark = words.sparkSession
    shared, known = spark.sparkContext.broadcast(lattice), set(lattice.weights)

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        into: dict[str, float] = defaultdict(float)
        for batch in batches:
            for word, n in zip(batch["word"], batch["n"]):
                shared.value.expect(bytes(word).decode("utf-8", "replace"), n, into)
        yield pd.DataFrame([(p, x) for p, x in into.items() if p in shared.value.weights], columns=["piece", "n"])

    rows = (words.where("n > 0").select("word", "n").mapInPandas(expect, "piece string, n double")
            .groupBy("piece").agg(F.sum("n").alias("n")).collect())  # no more rows than the vocabulary has pieces
    counts = dict.fromkeys(known, 0.01) | {r["piece"]: r["n"] + 0.01 for r in rows}
    total = math.log(sum(counts.values()))
    return Lattice({p: math.log(n) - total for p, n in counts.items()})


def score_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Log10 probability of every text, learned from the rows where ``held_out`` is false.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; other columns are
    ignored.  Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (smoothed word frequencies) and ``score`` (the subword
    model).  A null text is empty: its end alone is scored.  Repeated rows are
    scored each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", "held_out")
    words = staged(_count_words(docs), "word-counts")
    n_words, n_all, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n_all"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    ends = docs.where("not held_out").count()
    train, distinct = n_words + ends, n_distinct + (ends > 0)
    below = math.log10(train + 0.1 * (distinct + 1)) if train + distinct else math.log10(0.1)
    model = spark.sparkContext.broadcast(_refit(Lattice.from_vocabulary(vocabulary or default_vocabulary()), words))
    end_share = (ends + 1) / (train + 2)
    go_on, stop = math.log10(1 - end_share), math.log10(end_share)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = [bytes(w) for w in batch["word"]]
            logs = [model.value.score(w.decode("utf-8", "replace")) / math.log(10) + go_on for w in raw]
            yield pd.DataFrame({"word": run_hashes(raw, 1).view(np.int64), "n": batch["n"], "n_all": batch["n_all"], "log": logs})

    scored = staged(words.mapInPandas(score, "word long, n long, n_all long, log double"), "word-scores")
    top = scored.where(F.col("n_all") >= max(2, n_all * FREQUENT_SHARE)).orderBy("word").toPandas()
    frequent = spark.sparkContext.broadcast((top["word"].to_numpy(), top["n"].to_numpy(), top["log"].to_numpy()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document with the sums of its frequent words, and a row for each other word of it."""
        table, counts, logs = frequent.value
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            out = [[] for _ in range(9)]
            for doc, text, held_out in zip(*(c.to_pylist() for c in batch.columns)):
                own, times = np.unique(run_hashes(words_of(text), 1).view(np.int64), return_counts=True)
                at = np.minimum(np.searchsorted(table, own), max(0, len(table) - 1))
                hit = table[at] == own if len(table) else np.zeros(len(own), dtype=bool)
                n, t = counts[at[hit]] if len(table) else np.zeros(0), times[hit]
                rest, m = own[~hit], int((~hit).sum())
                row += 1
                sums = (int(times.sum()) + 1, int(t[n > 0].sum()) + (ends > 0),
                        float(t @ np.log10(n + 0.1)) + math.log10(ends + 0.1), float(t @ logs[at[hit]]) + stop if len(table) else stop)
                for column, first, others in zip(out, (row, doc, held_out, *sums, row, 0), (
                        np.full(m, row), None, None, np.zeros(m, int), np.zeros(m, int), np.zeros(m), np.zeros(m), rest, times[~hit])):
                    column.append(pa.array([first]))
                    column.append(pa.nulls(m) if others is None else pa.array(others))
            kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([x.cast(k) for x in c]) for c, k in zip(out, kinds)], names=names)

    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", "word", "times"]
    rows = docs.mapInArrow(look_up, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, "
                                    "score double, word long, times long")
    both = rows.join(scored.select("word", "n", "log"), "word", "left")
    return both.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.when(F.col("times") > 0, F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1)).otherwise(0)).alias("base"),
        F.sum(F.col("score") + F.when(F.col("times") > 0, F.col("times") * F.col("log")).otherwise(0)).alias("score"),
    ).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train).cast("long").alias("train_tokens"),
             (F.col("base") - F.col("n_tokens") * below).alias("base_score"), "score")
