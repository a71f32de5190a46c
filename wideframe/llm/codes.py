"""Compression of vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Components are scaled to whole numbers, so codes, codebooks and errors are
exact and do not depend on how rows are spread over tasks.

The nearest entry is found by Orchard's search.  Every entry has a list of the
other entries, nearest first.  A search compares a vector with the entries on
the list of the best entry so far, and goes over to the list of each better one
that it meets.  Entries compared once are marked.  It ends where the list goes
beyond twice the current distance: by the triangle inequality, nothing further
on can be as near.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Codebook:
    """Entries for one part of the vectors, with their lists of neighbours."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        np.fill_diagonal(apart, -1)  # so that each entry comes first on its own list, where it is cut off
        self.neighbours = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        self.apart = np.take_along_axis(apart, self.neighbours, axis=1)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry of every row, ties to smaller numbers."""
        best = np.zeros(len(rows), dtype=np.int64)
        distance = ((rows - self.entries[0]) ** 2).sum(axis=1)
        marked = np.zeros((len(rows), len(self.entries)), dtype=bool)
        marked[:, 0] = True
        place, active = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        while True:
            active = active[place[active] < len(self.entries) - 1]
            active = active[self.apart[best[active], place[active]] <= 4 * distance[active]]
            if not len(active):
                return best, distance
            other = self.neighbours[best[active], place[active]]
            place[active] += 1
            new = ~marked[active, other]
            at, other = active[new], other[new]
            marked[at, other] = True
            found = ((rows[at] - self.entries[other]) ** 2).sum(axis=1)
            better = (found < distance[at]) | ((found == distance[at]) & (other < best[at]))
            at = at[better]
            best[at], distance[at], place[at] = other[better], found[better], 0


def _whole(column: pa.Array, dim: int, parts: int, scale: int) -> np.ndarray:
    """Scaled components of a column of valid vectors, as rows x parts x components."""
    x = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    width = dim // parts
    if len(x) and float(np.abs(x).max()) >= np.sqrt(2**61 / width):
        raise ArithmeticError("squared distances of these vectors exceed 64 bits")
    return x.astype(np.int64).reshape(-1, parts, width)


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``vector`` has components, none of them null, NaN or infinite."""
    ok = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.size("vector") > 0).where(ok)


def fit_codebooks(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096) -> list[Codebook]:
    """A codebook of up to ``size`` entries for each of ``parts`` equal parts of the vectors.

    ``vectors`` has ``id`` and ``vector``, checked by :func:`valid_vectors`.  The
    first entries are the parts of the vectors with the smallest ids.  Each
    round assigns all parts of all vectors and moves every entry to the mean
    of its parts, rounded down; entries without parts stay.  Only sums come
    back to the driver, one for each component of each entry.  Without
    vectors there are no codebooks.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(size).toArrow().column(0)
    if not len(first):
        return []
    dim = len(first[0])
    if dim % parts:
        raise ValueError(f"vectors of {dim} components cannot be cut into {parts} equal parts")
    books = [Codebook(x) for x in np.moveaxis(_whole(first.combine_chunks(), dim, parts, scale), 1, 0)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros_like(b.entries) for b in books]
        count = [np.zeros(len(b.entries), dtype=np.int64) for b in books]
        for batch in batches:
            rows = _whole(batch.column(0), dim, parts, scale)
            for part, book in enumerate(books):
                code, _ = book.nearest(rows[:, part])
                np.add.at(total[part], code, rows[:, part])
                count[part] += np.bincount(code, minlength=len(count[part]))
        for part, (t, n) in enumerate(zip(total, count)):
            entry, position = np.indices(t.shape).reshape(2, -1)
            yield pa.RecordBatch.from_pydict({"part": np.full(len(entry), part), "entry": entry, "position": position,
                                              "total": t.ravel(), "n": n[entry]})

    for _ in range(rounds):
        moved = [b.entries.copy() for b in books]
        found = (vectors.select("vector").mapInArrow(sums, "part long, entry long, position long, total long, n long")
                 .groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0"))
        for r in found.collect():  # one row for each component of the codebooks
            moved[r["part"]][r["entry"], r["position"]] = r["total"] // r["n"]
        books = [Codebook(x) for x in moved]
    return books


def encode_vectors(vectors: DataFrame, books: list[Codebook], scale: int = 4096) -> DataFrame:
    """``vectors`` with ``code``, an entry number for each part, and ``error``, the squared distances summed up.

    ``vector`` must be valid (:func:`valid_vectors`); other columns stay, but
    for those named ``code`` and ``error``.
    """
    parts = len(books)

    @F.pandas_udf("struct<code:array<int>,error:long>")
    def encode(column):
        import pandas as pd
        if not len(column):
            return pd.DataFrame({"code": [], "error": []})
        rows = _whole(pa.array(column), len(column.iloc[0]), parts, scale)
        found = [book.nearest(rows[:, part]) for part, book in enumerate(books)]
        return pd.DataFrame({"code": list(np.stack([c for c, _ in found], axis=1).astype(np.int32)),
                             "error": sum(d for _, d in found)})

    return (vectors.drop("code", "error").withColumn("encoded", encode("vector"))
            .select(*vectors.drop("code", "error").columns, "encoded.code", "encoded.error"))


def compress(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, list[Codebook]]:
    """Codebooks learned from all of ``vectors`` (``id``, ``vector``), and the vectors encoded with them.

    Vectors that are null, empty or hold null or non-finite components are
    left out.  All others must have one length that ``parts`` divides.
    Repeated rows count as often as they occur; a null id comes after all
    others.  An empty table gives an empty table and no codebooks.
    """
    kept = valid_vectors(vectors)
    books = fit_codebooks(kept, parts, size, rounds, scale)
    return encode_vectors(kept, books, scale), books


def fingerprint(books: list[Codebook]) -> str:
    """SHA-256 of all components by part, entry and position, written as decimals with commas between them."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.entries.ravel().tolist()).encode()).hexdigest()
