"""Token sequences in training order, in shards of fixed-stride binary records.

Documents are tokenized and joined to streams, which are cut into sequences of
equal length.  A keyed Feistel permutation gives every sequence its slot in
the training order: a shuffle of any size that needs no sorting by random
numbers and can be computed for a single sequence.  Shard s holds the slots
from s * shard_size on, each in the same number of bytes, so a reader resumes
at any slot by seeking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wideframe.llm.staging import staged
from wideframe.llm.tokens import byte_bpe, default_tokenizer
from wideframe.llm.words import mix


def slots(index: np.ndarray, n: int, key: int, rounds: int = 4) -> np.ndarray:
    """A permutation of 0 to ``n - 1``, chosen by ``key``, applied to ``index``.

    The Feistel network permutes the next even power of two; results beyond
    ``n`` are permuted again until they fall inside (cycle-walking).
    """
    half = np.uint64(max(1, -(-max(n - 1, 1).bit_length() // 2)))
    low = np.uint64((1 << int(half)) - 1)
    out = np.asarray(index).astype(np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & low
        for r in range(rounds):
            left, right = right, left ^ (mix(right + np.uint64((key * 1_000_003 + r) % 2**63)) & low)
        out[walking] = left << half | right
        walking = out >= np.uint64(n)
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, length: int, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Sequences of ``length`` ids: ``task``, ``k`` (place in the task's stream), ``doc_id`` of its first token, ``ids``.

    Ids are little-endian unsigned 16-bit numbers; each document is followed
    by ``end_id``, and so is the last sequence of a stream until it is full.
    """
    path = tokenizer or default_tokenizer()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, k, stream, owners = TaskContext.get().partitionId(), 0, bytearray(), []

        def rows(upto: int) -> pa.RecordBatch:
            nonlocal k, owners
            n = upto // (2 * length)
            starts = np.array([at for at, _ in owners])
            own = [owners[i][1] for i in np.searchsorted(starts, np.arange(n) * 2 * length, side="right") - 1]
            out = pa.RecordBatch.from_arrays(
                [pa.array([task] * n, pa.int32()), pa.array(range(k, k + n), pa.int64()), pa.array(own, pa.int64()),
                 pa.array([bytes(stream[i:i + 2 * length]) for i in range(0, upto, 2 * length)], pa.binary())],
                names=["task", "k", "doc_id", "ids"])
            k += n
            del stream[:upto]
            last = int(np.searchsorted(starts, upto, side="right")) - 1
            owners = [(max(0, at - upto), doc) for at, doc in owners[last:]]
            return out

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = byte_bpe(path).encode(text or "")
                if len(ids) and ids.max() > 65_535:
                    raise ValueError("ids above 65,535 do not fit 16 bits")
                owners.append((len(stream), doc))
                stream += np.append(ids, end_id).astype("<u2").tobytes()
                if len(stream) > 2_000_000:
                    yield rows(len(stream) // (2 * length) * 2 * length)
        if stream:
            stream += np.full(-(len(stream) // 2) % length, end_id, dtype="<u2").tobytes()
            yield rows(len(stream))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "task int, k long, doc_id long, ids binary")


def training_shards(docs: DataFrame, key: int, length: int = 2048, shard_size: int = 1024,
                    tokenizer: str | None = None) -> DataFrame:
    """All tokens of ``docs`` as shards in training order, one row each.

    ``shard``; ``first_slot``; ``n_sequences`` (``shard_size``, but for the
    last); ``stride``, bytes of a sequence; ``doc_ids``, the document in which
    each sequence begins; ``payload``, the sequences one after the other.  A
    null text is empty; an empty table gives no shard.
    """
    made = staged(token_sequences(docs, length, tokenizer), "sequences")
    by_task = made.groupBy("task").agg(F.count("*").alias("n"))
    n = by_task.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    before = by_task.select("task", F.coalesce(F.sum("n").over(
        Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(slots(index.to_numpy(), n, key))

    def join(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("slot")
        return pd.DataFrame({"shard": shard["shard"].iloc[:1], "first_slot": shard["slot"].iloc[:1], "n_sequences": len(shard),
                             "stride": 2 * length, "doc_ids": [shard["doc_id"].tolist()], "payload": [b"".join(shard["ids"])]})

    return (made.join(F.broadcast(before), "task")  # a row for each task
           .withColumn("slot", slot(F.col("before") + F.col("k")))
            .withColumn("shard", F.floor(F.col("slot") / shard_size)).select("shard", "slot", "doc_id", "ids")
            .groupBy("shard").applyInPandas(join, "shard long, first_slot long, n_sequences long, stride int, "
                                                  "doc_ids array<long>, payload binary"))


def read_from(shards: DataFrame, slot: int) -> DataFrame:
    """Sequences from ``slot`` on, in training order: ``slot`` and ``ids``.  Earlier shards are not read."""
    rows = shards.where(F.col("first_slot") + F.col("n_sequences") > slot).select(
        "first_slot", "stride", "payload", F.explode(F.expr("sequence(0L, n_sequences - 1)")).alias("k"))
    return (rows.select((F.col("first_slot") + F.col("k")).alias("slot"),
                        F.expr("substring(payload, int(k * stride) + 1, stride)").alias("ids"))
            .where(F.col("slot") >= slot).orderBy("slot"))
