"""Removing strings of bytes that a document with a smaller id has as well.

Windows are the strings of ``length`` bytes that start at every byte of a text.
Two windows are equal if a sort of all suffixes, cut off at that length, puts
them in one group.  The sort goes from the most significant digit down, and
each pass looks only at the groups that are still shared:

1. The first digit of a window is its mark, the ``PART`` bytes in it with the
   least hash.  Equal windows have equal marks, and so have most neighbours:
   a stretch of neighbours with one mark is sorted as one.  Marks that occur
   once are done.
2. The next digit is all text of a stretch.  Where a mark has one text only,
   all its windows are equal.
3. Where a mark has several texts, the last digit is each window itself.

Every pass counts or takes least ids by key, so that a string which a third of
all documents share is no burden to any task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideframe.llm.sieve import passes, sieve
from wideframe.llm.staging import discard, staged
from wideframe.llm.words import mix

#: Bytes of a mark, a power of two; windows of a stretch; windows looked at in one go; texts of a mark compared in one task.
PART, STRETCH, BLOCK, GROUP = 16, 64, 2**16, 2_000

SPANS = "array<struct<start:int,end:int>>"

_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def _marks(text: np.ndarray, length: int) -> np.ndarray:
    """Mark of each window: the least hash of its parts."""
    if len(text) < length:
        return np.empty(0, dtype=np.uint64)
    h, size = _BYTE[text], 1
    while size < PART:
        left = h[:-size] * np.uint64(0x9E3779B97F4A7C15)
        h = (left ^ (left >> np.uint64(29))) + h[size:]
        size *= 2
    h, step, rest = mix(h), 1, length - PART
    while rest:
        step = min(step, rest)
        h = np.minimum(h[:-step], h[step:])
        rest, step = rest - step, 2 * step
    return h


def _stretches(text: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Stretches of windows with one mark in texts that lie one after another: text, first window, number, mark."""
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])  # the last window of each text has begun here
    borders = np.sort(np.concatenate([offsets, ends]))
    for at in range(0, len(text), BLOCK):
        marks = _marks(text[at:at + BLOCK + length - 1], length)
        if not len(marks):
            return
        new = np.r_[True, marks[1:] != marks[:-1]]
        new[borders[slice(*np.searchsorted(borders, (at, at + len(marks))))] - at] = True
        first = np.flatnonzero(new)
        size = np.diff(np.r_[first, len(marks)])
        long = size > STRETCH
        if long.any():
            new[np.concatenate([np.arange(i, i + n, STRETCH) for i, n in zip(first[long], size[long])])] = True
            first = np.flatnonzero(new)
            size = np.diff(np.r_[first, len(marks)])
        row = np.searchsorted(offsets, first + at, "right") - 1
        whole = first + at < ends[np.minimum(row, len(ends) - 1)]
        yield row[whole], first[whole] + at, size[whole], marks[first[whole]]


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, and where each value begins and the last one ends."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    text = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0]:offsets[-1]] if len(column) else np.empty(0, dtype=np.uint8)
    return text, offsets - offsets[:1]


def _repeated_marks(docs: DataFrame, length: int) -> DataFrame:
    """First pass: marks of more than one stretch."""

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, found in _stretches(*_bytes_of(batch.column(0)), length):
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["mark"])

    return docs.select("bytes").mapInArrow(marks, "mark long").groupBy("mark").count().where("count > 1").select("mark")


def _places(docs: DataFrame, marks: Broadcast, length: int, with_text: bool = False) -> DataFrame:
    """Stretches with one of the marks: document, first window and number of them, mark, hash of the text, the text if asked for."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, offsets = _bytes_of(batch.column(2))
            view = memoryview(text)
            for row, first, size, mark in _stretches(text, offsets, length):
                near = passes(marks.value, mark)
                row, first, size, mark = row[near], first[near], size[near], mark[near]
                bodies = [view[i:j] for i, j in zip(first.tolist(), (first + size + length - 1).tolist())]
                rest = np.array([xxhash.xxh3_64_intdigest(x) for x in bodies], dtype=np.uint64)
                bodies = [bytes(x) for x in bodies] if with_text else [None] * len(bodies)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(first - offsets[row]),
                     pa.array(size), pa.array(mark.view(np.int64)), pa.array(rest.view(np.int64)), pa.array(bodies, pa.binary())],
                    names=["doc", "copy", "first", "size", "mark", "rest", "body"])

    return docs.select("doc", "copy", "bytes").mapInArrow(
        places, "doc long, copy long, first long, size long, mark long, rest long, body binary")


def _compare(length: int):
    """Last pass for marks with a bounded number of texts: least document of every window, for each run of windows that share it."""

    def runs(mark: int, texts: list[tuple]) -> Iterator[tuple]:
        least: dict[bytes, int] = {}
        windows = [[body[i:i + length] for i in range(len(body) - length + 1)] for *_, body in texts]
        for k in sorted(range(len(texts)), key=lambda k: -texts[k][1]):
            least.update(dict.fromkeys(windows[k], texts[k][1]))  # the first document comes last and stays
        for (rest, _, last, _), own in zip(texts, windows):
            docs, begin = [least[window] for window in own], 0
            for i in range(1, len(docs) + 1):
                if i == len(docs) or docs[i] != docs[begin]:
                    if docs[begin] < last:
                        yield mark, rest, begin, i, docs[begin]
                    begin = i

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["mark", "rest", "begin", "end", "least"]
        mark, texts, out = None, [], []
        for batch in batches:
            for own, *text in zip(*(c.to_pylist() for c in batch.columns)):
                if own != mark:
                    out += runs(mark, texts)
                    mark, texts = own, []
                texts.append(tuple(text))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=names)
                out = []
        if out := list(runs(mark, texts)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=names)

    return compare


def _least_documents(docs: DataFrame, length: int) -> DataFrame:
    """Second and third pass: the least document of windows ``begin`` to ``end`` of each text of a mark, if not all have that id.

    A null ``end`` stands for all windows.
    """
    repeated = staged(_repeated_marks(docs, length), "marks")
    marks = sieve(repeated, "mark")
    texts = staged(_places(docs, marks, length).groupBy("mark", "rest").agg(F.min("doc").alias("least"), F.max("doc").alias("last")),
                   "texts")
    marks.destroy()
    discard(repeated)
    of_mark = texts.groupBy("mark").agg(F.count("*").alias("n"), F.min("least").alias("lo"), F.max("last").alias("hi"))
    shared = staged(texts.join(of_mark.where("lo < hi").select("mark", "n"), "mark"), "shared-texts")
    discard(texts)
    alone = shared.where("n = 1").selectExpr("mark", "rest", "0L begin", "cast(null as long) end", "least")
    several = shared.where("n > 1")
    marks = sieve(several.select("mark").distinct(), "mark")
    bodies = _places(docs, marks, length, with_text=True).select("mark", "rest", "body").dropDuplicates(["mark", "rest"])
    bodies = staged(several.join(bodies, ["mark", "rest"]).select("mark", "rest", "least", "last", "body", "n"), "bodies")
    marks.destroy()
    few = (bodies.where(F.col("n") <= GROUP).drop("n").repartition("mark").sortWithinPartitions("mark")
           .mapInArrow(_compare(length), "mark long, rest long, begin long, end long, least long"))
    windows = bodies.where(F.col("n") > GROUP).select(
        "mark", "rest", "last", F.col("least").alias("own"),
        F.explode(F.expr(f"sequence(0L, bigint(length(body) - {length}))")).alias("begin"), "body").withColumn(
        "window", F.expr(f"substring(body, int(begin) + 1, {length})")).drop("body")
    first = windows.groupBy("window").agg(F.min("own").alias("least"))
    many = windows.join(first, "window").where("least < last").selectExpr("mark", "rest", "begin", "begin + 1 end", "least")
    found = staged(alone.unionByName(few).unionByName(many), "least-documents")
    discard(shared)
    discard(bodies)
    return found


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc``, ``copy`` and ``spans``: where each document has windows that one with a smaller number has as well.

    ``docs`` has ``doc``, ``copy`` and ``bytes``.  A span is one number, its
    start times 2^32 plus its end; spans may overlap.
    """
    least = _least_documents(docs, length)
    marks = sieve(least.select("mark").distinct(), "mark")
    places = _places(docs, marks, length).drop("body").join(least, ["mark", "rest"]).where("least < doc")
    span = (F.col("first") + F.col("begin")) * 2**32 + F.col("first") + F.coalesce("end", "size") + (length - 1)
    spans = staged(places.groupBy("doc", "copy").agg(F.collect_list(span).alias("spans")), "spans")
    marks.destroy()
    discard(least)
    return spans


def _cut(text: bytes, spans: np.ndarray) -> tuple[bytes, list[dict]]:
    """What is left of ``text`` without the spans, and the spans with overlapping and touching ones joined."""
    spans = np.sort(spans)
    start, end = spans >> 32, np.maximum.accumulate(spans & (2**32 - 1))
    gap = start[1:] > end[:-1]
    start, end = start[np.r_[True, gap]].tolist(), end[np.r_[gap, True]].tolist()
    return (b"".join(text[i:j] for i, j in zip([0, *end], [*start, len(text)])),
            [{"start": i, "end": j} for i, j in zip(start, end)])


def remove_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with ``kept``, the bytes of ``text`` that no repeated string covers, and ``removed``, where the others stood.

    A string of ``length`` bytes (more than 16) is repeated if it also starts in
    a document with a smaller ``doc_id``; a null id comes before all.  Strings
    never go from one text to the next, and are judged on the texts as given.
    Rows with equal ids take nothing from each other.  ``removed`` lists
    start and end of each run of removed bytes; what is left need not be
    valid UTF-8.  Null and empty texts give no bytes.  Other columns stay, but
    for those named ``kept`` and ``removed``.
    """
    if length <= PART:
        raise ValueError(f"strings of {length} bytes are too short; at least {PART + 1} are needed")
    names = [c for c in docs.columns if c not in ("kept", "removed")]
    bytes_ = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), bytes_.alias("bytes"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc"), F.xxhash64("text").alias("copy"))
    spans = repeated_spans(rows, length)
    changed = sieve(spans.select(F.xxhash64("doc", "copy").alias("key")), "key")

    @F.pandas_udf("boolean")
    def may_change(key):
        import pandas as pd
        return pd.Series(passes(changed.value, key.to_numpy()))

    @F.pandas_udf(f"struct<kept:binary,removed:{SPANS}>")
    def cut(text, own):
        import pandas as pd
        return pd.DataFrame([(t, []) if o is None else _cut(t, o) for t, o in zip(text, own)], columns=["kept", "removed"])

    # Only texts that may have changed are shuffled to their spans.
    rows = rows.withColumn("changes", may_change(F.xxhash64("doc", "copy")))
    none = F.from_json(F.lit("[]"), SPANS)
    same = rows.where("not changes").select("row.*", F.col("bytes").alias("kept"), none.alias("removed"))
    other = rows.where("changes").join(spans, ["doc", "copy"], "left").withColumn("cut", cut("bytes", "spans"))
    return same.unionByName(other.select("row.*", "cut.kept", "cut.removed"))
