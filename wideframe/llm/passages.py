"""Removing passages that repeat within or across documents.

Two kinds of repeats are found, and the occurrence that comes first in the
order of documents stays:

* Units: texts are cut into lines, and within lines into sentences.  Short
  units repeat by chance, so only runs of neighbouring repeats with enough
  words together are removed.
* Runs of ``RUN`` words, wherever they begin and end, so that a passage pasted
  into the middle of a sentence goes from its first word to its last.

Few runs of words need to be compared one by one.  Each run has a mark, the
least hash of its shorter runs of ``PART`` words; equal runs have equal marks,
and neighbouring runs mostly share theirs.  A stretch of neighbours with the
same mark is left out if its mark occurs nowhere else, and compared as a whole
if it is the same wherever its mark occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideframe.llm.staging import staged
from wideframe.llm.words import mix, run_hashes, words_of

#: White space that ends a unit: a line end, or what follows the end of a sentence.
_END = re.compile(r"\s*\n\s*|(?<=[.!?…。！？])\s+")

#: What :func:`words_of` takes for a word.
_WORD = re.compile(r"[^ \t\n\r\x0b\f]+")

#: Words of a run that is found wherever it stands, and of its parts: a run has 32 of them.
RUN, PART = 50, 19

#: Units are numbered from 0.  Stretches of runs have larger numbers: their first word times ``SPAN``, and how many runs
#: follow the first one.
FIRST_RUN, SPAN = 2**32, 64

#: Bits of a table of marks (16 MB), and of the pieces it is put together from.
MARK_BITS, PIECE_BITS = 2**27, 2**15

REMOVED = "array<struct<start:int,end:int>>"


def units_of(text: str) -> list[tuple[int, int]]:
    """Start and end of each unit; together they cover the text, with the white space after each unit in it."""
    ends = [m.end() for m in _END.finditer(text)]
    starts = [0, *ends]
    return [(i, j) for i, j in zip(starts, [*ends, len(text)]) if j > i]


def _stretches(words: list[bytes]) -> tuple[np.ndarray, ...]:
    """Hashes of all runs; then of each stretch of runs with one mark: mark, first run, number of runs, hash."""
    if len(words) < RUN:
        return (np.empty(0, dtype=np.uint64),) * 5
    runs, marks = run_hashes(words, RUN), run_hashes(words, PART)
    for step in (1, 2, 4, 8, 16):
        marks = np.minimum(marks[:-step], marks[step:])
    starts = np.flatnonzero(np.r_[True, marks[1:] != marks[:-1]])
    sizes = np.diff(np.r_[starts, len(marks)])
    return runs, marks[starts], starts, sizes, mix(runs[starts] ^ mix(runs[starts + sizes - 1] + sizes.astype(np.uint64)))


def _repeated_marks(docs: DataFrame) -> np.ndarray:
    """Two tables of bits: marks that occur more than once, and those of them whose stretches differ.

    A few other marks share their bits, which costs some comparisons.
    """

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.empty(0, dtype=np.uint64),) * 2]
            for text in batch.column(0).to_pylist():
                _, own, _, sizes, hashes = _stretches(words_of(text))
                long = sizes > RUN - PART + 1  # words that go round in circles: runs repeat within the stretch
                found += [(own, hashes), (own[long], ~hashes[long])]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in zip(*found)],
                                             names=["mark", "stretch"])

    bit = F.col("mark").bitwiseAND(F.lit(MARK_BITS - 1))
    pieces = (docs.select("text").mapInArrow(marks, "mark long, stretch long").groupBy("mark")
              .agg(F.count("*").alias("n"), (F.min("stretch") < F.max("stretch")).alias("differ")).where("n > 1")
              .groupBy("differ", F.floor(bit / PIECE_BITS).alias("piece"))
              .agg(F.bitmap_construct_agg(bit % PIECE_BITS).alias("bits")))
    tables = np.zeros((2, MARK_BITS // PIECE_BITS, PIECE_BITS // 8), dtype=np.uint8)
    for differ, piece, bits in pieces.collect():  # their number is fixed
        tables[int(differ), piece] = np.frombuffer(bits, dtype=np.uint8)
    return tables.reshape(2, -1)


def _digests(docs: DataFrame) -> DataFrame:
    """Number and hash of each unit with words, and of runs and stretches of runs that may occur twice."""
    docs = docs.where("text <> ''").select("doc", "copy", "text")
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_marks(docs))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, differing = shared.value
        for batch in batches:
            numbers, own = [], []
            for text in batch.column(2).to_pylist():
                units = [(k, words) for k, (i, j) in enumerate(units_of(text)) if (words := words_of(text[i:j]))]
                at = np.array([k for k, _ in units], dtype=np.int64)
                hashes = np.array([xxhash.xxh3_64_intdigest(b" ".join(w)) for _, w in units], dtype=np.uint64)
                runs, marks, starts, sizes, stretches = _stretches(words_of(text))
                if len(runs):
                    byte = (marks % np.uint64(MARK_BITS)) >> np.uint64(3)
                    mask = np.uint8(1) << (marks & np.uint64(7)).astype(np.uint8)
                    single = differing[byte] & mask > 0
                    whole = ~single & (repeated[byte] & mask > 0)
                    each = np.flatnonzero(np.repeat(single, sizes))
                    at = np.r_[at, FIRST_RUN + SPAN * starts[whole] + sizes[whole] - 1, FIRST_RUN + SPAN * each]
                    hashes = np.r_[hashes, stretches[whole], runs[each]]
                numbers.append(at)
                own.append(hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(numbers, pa.list_(pa.int64())), pa.array(own, pa.list_(pa.int64()))],
                names=["doc", "copy", "units", "digests"])

    return docs.mapInArrow(digests, "doc long, copy long, units array<long>, digests array<long>")


def _cut(text: str, repeats: list[int], min_words: int) -> tuple[str, list[tuple[int, int]]]:
    """The text without repeated runs of words and runs of repeated units of ``min_words`` words or more, and their offsets."""
    units, repeated, runs = units_of(text), {k for k in repeats if k < FIRST_RUN}, []
    for k in sorted(repeated):
        if k - 1 in repeated:
            runs[-1][1] = units[k][1]
        else:
            runs.append([*units[k]])
    found = [(i, j) for i, j in runs if len(text[i:j].split()) >= min_words]
    if len(repeated) < len(repeats):
        starts = [*(m.start() for m in _WORD.finditer(text)), len(text)]
        for first, more in (divmod(k - FIRST_RUN, SPAN) for k in repeats if k >= FIRST_RUN):
            found.append((starts[first], starts[first + more + RUN]))
    spans: list[tuple[int, int]] = []
    for i, j in sorted(found):
        if spans and i <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(j, spans[-1][1])
        else:
            spans.append((i, j))
    kept, at = [], 0
    for i, j in spans:
        kept.append(text[at:i])
        at = j
    return "".join([*kept, text[at:]]), spans


def remove_repeats(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """``docs`` with later occurrences of repeated passages taken out of ``text``.

    Every run of ``RUN`` words that stands earlier goes, and every line or
    sentence that stands earlier as one, if it has ``min_words`` words together
    with repeated neighbours.  A run that overlaps its first occurrence stays.

    All columns stay; ``removed`` lists the start and end of each passage taken
    out, as offsets in the original text (a column of that name is replaced).
    The first occurrence is the one with the smallest ``doc_id``, a null one
    before all, and the smallest place in its text.  Rows equal in ``doc_id``
    and ``text`` are one document and lose the same passages.  Null and empty
    texts stay as they are, with nothing removed.
    """
    docs = (docs.drop("removed").withColumn("doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)))
            .withColumn("copy", F.xxhash64("text")))
    units = staged(_digests(docs), "units")
    every = units.select("doc", "copy", F.explode(F.arrays_zip("units", "digests")).alias("at")).select(
        "doc", "copy", F.col("at.units").alias("unit"), F.col("at.digests").alias("digest"))
    place = F.struct("doc", "copy", "unit")
    first = staged(every.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                   .where("n > 1").select("digest", "first"), "repeated-units")
    overlaps = F.expr(f"doc = first.doc and copy = first.copy and unit >= {FIRST_RUN} and unit < first.unit + {SPAN * RUN}")
    repeats = (every.join(first, "digest").where(place != F.col("first")).where(~overlaps)
               .groupBy("doc", "copy").agg(F.collect_set("unit").alias("repeats")))

    @F.udf(f"struct<text:string,removed:{REMOVED}>", useArrow=True)
    def cut(text: str | None, own: list[int] | None):
        return None if own is None else _cut(text, own, min_words)

    names = [c for c in docs.columns if c not in ("doc", "copy")]
    done = docs.join(staged(repeats, "repeats"), ["doc", "copy"], "left").withColumn(
        "cut", cut(F.when(F.col("repeats").isNotNull(), F.col("text")), "repeats"))
    return done.select(*(F.when(F.col("cut").isNotNull(), F.col("cut.text")).otherwise(F.col("text")).alias(c)
                         if c == "text" else F.col(f"`{c}`") for c in names),
                       F.coalesce("cut.removed", F.from_json(F.lit("[]"), REMOVED)).alias("removed"))
