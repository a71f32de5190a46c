"""Packing documents into training sequences of a fixed capacity.

A sequence holds at most ``capacity`` tokens, so there are at most
``capacity`` different piece lengths, whatever the number of documents.  The
packing is therefore planned on the histogram of lengths: a plan says "3,120
sequences of lengths 1500, 400 and 148", and pieces of equal length are
interchangeable.  Only the histogram and the plan pass through the driver;
pieces find their place by their rank among the pieces of their length.

The plan is made by exact complements: for each length, from the longest, the
gap it leaves is looked up among single lengths, sums of two and sums of
three lengths that are still available, and as many sequences as the scarcest
of them allows are closed with no gap at all.  What is left is placed by best
fit: the longest piece first, into the open sequence with the smallest gap
that holds it.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wideframe.llm.staging import staged
from wideframe.llm.tokens import byte_bpe, default_tokenizer

PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
                "task int, task_rank long")


def _complement(free: np.ndarray, length: int, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that fill ``gap`` exactly beside one piece of ``length``."""

    def available(*parts: int) -> bool:
        return all(free[p] >= n for p, n in Counter((length, *parts)).items())

    def pair(total: int, most: int, *beside: int) -> tuple[int, int] | None:
        """Two lengths with this sum, the larger one as large as possible but at most ``most``."""
        low, high = (total + 1) // 2, min(total - 1, most)
        if high < low:
            return None
        larger = np.arange(high, low - 1, -1)
        for a in larger[(free[larger] > 0) & (free[total - larger] > 0)][:8]:
            if available(int(a), int(total - a), *beside):
                return int(a), int(total - a)
        return None

    if available(gap):
        return (gap,)
    if found := pair(gap, gap - 1):
        return found
    for a in np.flatnonzero(free[:gap - 1])[::-1]:
        if 3 * a < gap:
            break
        if found := pair(gap - int(a), int(a), int(a)):
            return (int(a), *found)
    return None


def plan_packing(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences for ``counts[n]`` pieces of each length n: (how many sequences, the lengths in each).

    The capacity is ``len(counts) - 1``.  Every piece is placed once.
    """
    free, capacity = counts.astype(np.int64).copy(), len(counts) - 1
    plan: list[tuple[int, tuple[int, ...]]] = []
    for length in range(capacity, 0, -1):
        while free[length]:
            parts = () if length == capacity else _complement(free, length, capacity - length)
            if parts is None:
                break
            need = Counter((length, *parts))
            times = min(int(free[p]) // n for p, n in need.items())
            for p, n in need.items():
                free[p] -= n * times
            plan.append((times, (length, *parts)))
    open_by_gap: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        left = int(free[length])
        while left:
            gap = min((g for g, held in open_by_gap.items() if g >= length and held), default=None)
            if gap is None:
                opened = -(-left // (capacity // length))  # as many as these pieces fill among themselves
                open_by_gap[capacity - length].append((opened, (length,)))
                left -= opened
                continue
            times, parts = open_by_gap[gap].pop()
            used = min(times, left)
            if times > used:
                open_by_gap[gap].append((times - used, parts))
            open_by_gap[gap - length].append((used, (*parts, length)))
            left -= used
    return plan + [x for held in open_by_gap.values() for x in held]


def _places(plan: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, sequence of the first rank, offset) for each run of pieces in the plan."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for times, parts in plan:
        offset = 0
        for length in parts:
            rows.append((length, used[length], used[length] + times - 1, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return rows


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """Each document's ids and an end id, cut from the end into pieces of ``capacity``.

    Columns: ``doc_id``, ``piece``, ``start`` (ids of the document before the
    piece), ``length``, ``ids_crc32`` (of the little-endian 32-bit ids),
    ``task`` and ``task_rank`` (the piece's rank among pieces of its length in
    its task), and ``ids`` as bytes if ``keep_ids``.  A null text is empty
    and gives one piece with the end id alone.
    """
    path, end = tokenizer or default_tokenizer(), int(end_id).to_bytes(4, "little")
    schema = PIECE_SCHEMA + (", ids binary" if keep_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, ranks = byte_bpe(path), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encoder.encode(text or "").tobytes() + end
                    n = len(ids) // 4
                    first = n % capacity or capacity
                    for piece, stop in enumerate(range(first, n + 1, capacity)):
                        start = max(0, stop - capacity) if piece else 0
                        own = ids[4 * start:4 * stop]
                        rows.append((doc, piece, start, stop - start, zlib.crc32(own), task, ranks[stop - start], own))
                        ranks[stop - start] += 1
                columns = list(zip(*rows))[:8 if keep_ids else 7]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=names[:len(columns)])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0,
                   keep_ids: bool = False) -> DataFrame:
    """Place every token of ``docs`` (``doc_id``, ``text``) in as few sequences as the plan finds.

    Adds ``sequence_id`` (from 0, gapless) and ``offset`` (the piece's place
    in its sequence, gapless from 0) to the columns of :func:`token_pieces`.
    Repeated rows are packed each; an empty table gives an empty result;
    other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = staged(token_pieces(docs, tokenizer, capacity, end_id, keep_ids), "pieces")
    by_task = staged(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # at most `capacity` rows
        counts[length] = n
    places = spark.createDataFrame(_places(plan_packing(counts)),
                                   "length long, first_rank long, last_rank long, first_sequence long, offset long")
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("task_rank")
    # The plan has a few runs for each length, however many pieces there are, so it can be broadcast.
    return (pieces.join(before, ["task", "length"]).withColumn("rank", rank)
            .join(F.broadcast(places), (pieces["length"] == places["length"])
                  & F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
            .select("doc_id", "piece", "start", pieces["length"], "ids_crc32",
                    (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset",
                    *(["ids"] if keep_ids else [])))
