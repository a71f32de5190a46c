"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A document's shingles are thrown into a parity sketch: each shingle flips one
bit, so two sketches differ in no more bits than the sets differ in elements.
At similarity t, sets of a and b elements differ in at most
(1 - t) / (1 + t) * (a + b) elements.  A sketch is cut into more blocks than
that, and by the pigeonhole principle some blocks of two similar documents
are equal.  Sketches are kept per size band, since similar sets have similar
sizes; documents near a border are in both bands.

1. One pass over the texts gives each document's set size, a fingerprint of
   its set, and the hashes of its non-empty blocks.  From here on, documents
   with equal sets are one.
2. Blocks are brought together by their hash.  A document stays only if it
   shares as many blocks as the bound demands of a similar pair.  If that are m
   of its s shared blocks, the s - m + 1 rarest are kept: two similar documents
   still have one of them in common, while passages that stand in very many
   documents no longer bring these together.
3. Documents that share blocks form groups.  Inside a group, sketches rule out
   pairs by their Hamming distance, and the shingle sets decide the rest.
   Groups are compared in blocks of documents, and only as many links are
   returned as it takes to connect the documents: a group of g copies gives
   fewer than g links from each comparison, not g * g.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideframe.functions.components import connected_components
from wideframe.llm.staging import discard, staged
from wideframe.llm.words import mix, shingles

#: Blocks that are sent together, documents compared in one task with as many
#: others, and ids that may be broadcast (16 bytes each).
CHUNK_BLOCKS, GROUP_DOCS, BROADCAST_IDS = 1_000_000, 1024, 1_000_000

#: Turns in which the blocks of a bucket are compared.  Every bucket names its sets anew, so there
#: are few buckets, and turns keep down the memory that each takes.
TURNS = 8

#: Sets up to this size have a block for every shingle.
SMALL_SET = 64


def _most_apart(size: int, percent: int) -> int:
    """Most elements in which a set of this size and a similar set that is no smaller can differ."""
    return size * (100 - percent) // percent


def _bands(size: int, percent: int) -> set[int]:
    """Size bands (powers of two) in which a set meets every similar set: its own and that of its largest partner."""
    return {size.bit_length(), (100 * size // percent).bit_length()}


def _fingerprint(own: np.ndarray) -> int:
    """One signed 64-bit number for a set of shingles; 0 for the empty set."""
    return int(np.bitwise_xor.reduce(mix(own + np.uint64(len(own)))).astype(np.int64)) if len(own) else 0


def _blocks(own: np.ndarray, band: int, percent: int) -> np.ndarray:
    """Hashes of the non-empty blocks of the parity sketch for ``band``."""
    salt = np.uint64(band)
    if 2**band <= SMALL_SET:
        return mix(own + salt)
    spread = mix(own ^ (salt << np.uint64(32)))
    block = spread % np.uint64(math.ceil(1.5 * _most_apart(2**band, percent)) + 1)
    order = np.argsort(block)
    block = block[order]
    starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
    return mix(np.bitwise_xor.reduceat(mix(spread[order]), starts) + mix(block[starts] + salt))


def _short(blocks: np.ndarray) -> bytes:
    """The lower 48 bits of each number; with the bucket, enough to tell blocks apart."""
    return blocks.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _long(raw: bytes) -> np.ndarray:
    """What :func:`_short` packed."""
    wide = np.zeros((len(raw) // 6, 8), dtype=np.uint8)
    wide[:, :6] = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def document_key() -> Column:
    """A number for each document: the same for rows equal in ``doc_id`` and ``text``, and only for them."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("doc_id").isNull(), "text")


def _sketch(docs: DataFrame, width: int, percent: int, buckets: int) -> DataFrame:
    """A row for each document (``doc_id``, ``key``, ``n``, ``fingerprint``), and rows that carry blocks of many documents.

    Of the latter, ``bucket`` says where the blocks meet; ``sets``, ``terms``,
    ``counts`` and ``blocks`` are packed arrays: the fingerprint of each set,
    its band and the blocks it shares at least with any similar set, how many
    of the blocks are its own, and the blocks.
    """
    schema = ("doc_id long, key long, n long, fingerprint long, bucket int, sets binary, terms binary, counts binary, "
              "blocks binary")
    names = ["doc_id", "key", "n", "fingerprint", "bucket", "sets", "terms", "counts", "blocks"]
    kinds = [*[pa.int64()] * 4, pa.int32(), *[pa.binary()] * 4]

    def packed(held: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        blocks = np.concatenate([h[2] for h in held])
        owner = np.repeat(np.arange(len(held)), [len(h[2]) for h in held])
        bucket = (blocks >> np.uint64(48)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        sets = np.array([h[0] for h in held], dtype=np.int64)
        terms = np.array([h[1] for h in held], dtype=np.int64)
        bucket, owner, blocks = bucket[order], owner[order], blocks[order]
        cuts = np.r_[np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]), len(bucket)]
        rows = []
        for i, j in zip(cuts, cuts[1:]):
            own, counts = np.unique(owner[i:j], return_counts=True)
            rows.append((None, None, None, None, int(bucket[i]), sets[own].tobytes(), terms[own].tobytes(),
                         counts.astype(np.int32).tobytes(), _short(blocks[i:j])))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, np.ndarray]] = []
        seen: set[int] = set()
        waiting = 0
        for batch in batches:
            sizes, prints = [], []
            for text in batch.column(2):
                own = shingles(text.as_py(), width)
                fingerprint = _fingerprint(own)
                sizes.append(len(own))
                prints.append(fingerprint)
                if len(own) and fingerprint not in seen:
                    seen.add(fingerprint)
                    for band in _bands(len(own), percent):
                        blocks = _blocks(own, band, percent)
                        at_least = max(1, len(blocks) - _most_apart(len(own), percent))
                        held.append((fingerprint, band << 32 | at_least, blocks))
                        waiting += len(blocks)
                if waiting >= CHUNK_BLOCKS:
                    yield packed(held)
                    held, seen, waiting = [], set(), 0
            empty = [None] * len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()),
                 *(pa.array(empty, k) for k in kinds[4:])], names=names)
        if held:
            yield packed(held)

    return docs.select("doc_id", "key", "text").mapInArrow(sketch, schema)


def _shared(bucket: pd.DataFrame) -> pd.DataFrame:
    """Of each set, the blocks that another set in this bucket has too, as numbers that are smaller for rarer blocks."""
    counts, sets, terms = (np.frombuffer(b"".join(bucket[c]), dtype=kind)
                           for c, kind in (("counts", np.int32), ("sets", np.int64), ("terms", np.int64)))
    owner = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    raw = np.frombuffer(b"".join(bucket["blocks"]), dtype=np.uint8).reshape(-1, 6)
    salt = np.uint64(bucket["bucket"].iloc[0]) << np.uint64(48)
    found = []
    for turn in range(TURNS):
        own = np.flatnonzero(raw[:, 0] % TURNS == turn)  # equal blocks have the same turn
        found.append(_shared_blocks(sets[owner[own]], terms[owner[own]], _long(raw[own].tobytes()), salt))
    return pd.concat(found, ignore_index=True)


def _shared_blocks(sets: np.ndarray, terms: np.ndarray, blocks: np.ndarray, salt: np.uint64) -> pd.DataFrame:
    def keep(which: np.ndarray) -> None:
        nonlocal sets, terms, blocks
        sets, terms, blocks = sets[which], terms[which], blocks[which]

    if len(sets):
        keep(np.lexsort((sets, blocks)))
        keep(np.r_[True, (blocks[1:] != blocks[:-1]) | (sets[1:] != sets[:-1])])
        same = blocks[1:] == blocks[:-1]
        keep(np.r_[False, same] | np.r_[same, False])
    if not len(sets):
        return pd.DataFrame({"fingerprint": [], "terms": [], "keys": []}, dtype=object)
    firsts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]])
    times = np.diff(np.r_[firsts, len(blocks)])
    level = np.repeat(np.minimum(4 * np.log2(times), 127).astype(np.uint64), times)
    blocks = level << np.uint64(56) | mix(blocks + salt) >> np.uint64(8)
    keep(np.lexsort((terms, sets)))
    starts = np.flatnonzero(np.r_[True, (sets[1:] != sets[:-1]) | (terms[1:] != terms[:-1])])
    return pd.DataFrame({"fingerprint": sets[starts], "terms": terms[starts],
                         "keys": np.split(blocks.view(np.int64), starts[1:])})


def links_between(sets: list[np.ndarray], names: list[int], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Enough of the similar pairs to connect all sets that similar pairs connect.

    ``side`` is 0 or 1; if both occur, only pairs of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    bits = 1 << max(6, int(4 * sizes.max()).bit_length())
    sketches = np.zeros((len(sets), bits // 64), dtype=np.uint64)
    for row, own in zip(sketches, sets):
        place, odd = np.unique(own % np.uint64(bits), return_counts=True)
        place = place[odd % 2 == 1]
        np.bitwise_or.at(row, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    root = np.arange(len(sets))
    two_sided, found = len(np.unique(side)) > 1, []
    for i in range(len(sets)):
        others = np.flatnonzero(side != side[i]) if two_sided else np.arange(i)
        if two_sided and side[i]:
            continue
        others = others[root[others] != root[i]]
        apart = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        near = (100 + percent) * apart <= (100 - percent) * (sizes[others] + sizes[i])
        for j in others[near][np.argsort(apart[near], kind="stable")]:
            if root[i] != root[j]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    found.append((names[i], names[j]))
                    root[root == root[j]] = root[i]
    return found


def _links(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect the similar sets of each cluster.

    ``members`` has ``fingerprint``, the ``key`` of a document with that set, and ``cluster``.  A cluster of
    more than ``GROUP_DOCS`` sets is dealt into parts, and each two parts are
    compared in a task of their own; small clusters share tasks.
    """
    ids = staged(members.select("key").distinct(), "member-keys")
    n = ids.count()
    docs = docs.join(F.broadcast(ids) if n <= BROADCAST_IDS else ids, "key", "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [shingles(t.as_py(), width) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([_fingerprint(x) for x in own], pa.int64()),
                                              pa.array([x.tobytes() for x in own], pa.binary())],
                                             names=["fingerprint", "shingles"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int]] = []
        for _, own in group.groupby("cluster", sort=False):
            found += links_between([np.frombuffer(x, dtype=np.uint64) for x in own["shingles"]],
                                   own["fingerprint"].tolist(), own["side"].to_numpy(), percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    parts = (members.groupBy("cluster").agg(F.ceil(F.count("*") / GROUP_DOCS).alias("parts")))
    placed = (members.join(parts, "cluster")
              .withColumn("part", F.expr("pmod(xxhash64(fingerprint), parts)"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("fingerprint", "cluster", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                      (F.col("part") > F.col("other")).cast("int").alias("side"),
                      F.when(F.col("parts") > 1, F.col("cluster"))
                      .otherwise(F.pmod(F.xxhash64("cluster"), F.lit(n // GROUP_DOCS + 1))).alias("task")))
    return (docs.select("text").mapInArrow(sets, "fingerprint long, shingles binary").join(placed, "fingerprint")
            .groupBy("task", "i", "j").applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of :func:`document_classes`."""
    return document_classes(docs, width, percent).select("doc_id", "n_shingles", "component_id")


def document_classes(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """The class of near-duplicates of every document.

    Two documents link when their sets of ``width``-word shingles have at
    least ``percent`` hundredths of their union in common; ``component_id`` is
    the smallest ``doc_id`` reachable by links.  ``n_shingles`` is the size of
    the set.  Texts with fewer words than ``width`` have one shingle, the
    whole text; null texts and texts without words have none and link with
    nothing.  Each row gives one row; other columns are ignored.

    ``key`` is the :func:`document_key`, and ``class_key`` that of the document
    with the smallest ``doc_id`` of the class, a null one after all others.
    Documents are told apart by it where they share an id or have none.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must be from 70 to 100: below, similar sets may share no block")
    docs = docs.select(F.col("doc_id").cast("long"), document_key().alias("key"), "text")
    sketched = staged(_sketch(docs, width, percent, 4 + docs.rdd.getNumPartitions()), "sketches")
    stats = staged(sketched.where("n is not null").select("doc_id", "key", "n", "fingerprint"), "set-sizes")
    document = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    sets = staged(stats.where("n > 0").groupBy("fingerprint").agg(F.min(document).alias("least")), "sets")
    shared = (sketched.where("bucket is not null").select("bucket", "sets", "terms", "counts", "blocks")
              .groupBy("bucket").applyInPandas(_shared, "fingerprint long, terms long, keys array<long>")
              .groupBy("fingerprint", "terms").agg(F.flatten(F.collect_list("keys")).alias("keys"))
              .where("size(keys) >= (terms & 4294967295)"))
    # A set in two bands is two nodes: sets of very different sizes never meet in a cluster.
    shared = staged(shared.select("fingerprint", F.expr("xxhash64(fingerprint, terms >> 32)").alias("node"),
                                  F.expr("slice(array_sort(keys), 1, int(size(keys) - (terms & 4294967295) + 1))").alias("keys")),
                    "shared-blocks")
    discard(sketched)  # the largest table here, and no longer needed
    entries = shared.select("node", F.explode("keys").alias("key"))
    first = staged(entries.groupBy("key").agg(F.min("node").alias("first")), "first-of-block")
    clusters = connected_components(entries.join(first, "key").where("first <> node"), "first", "node")
    members = staged(clusters.select("node", F.col("component").alias("cluster"))
                     .join(shared.select("node", "fingerprint"), "node").drop("node").join(sets.select("fingerprint", "least.key"), "fingerprint"), "members")
    links = staged(_links(docs, members, width, percent), "links")
    classes = connected_components(links)
    of_set = (sets.join(classes, sets["fingerprint"] == classes["node"], "left")
              .select("fingerprint", F.coalesce("component", "fingerprint").alias("class"), "least"))
    of_set = staged(of_set, "classes")
    first = of_set.groupBy("class").agg(F.min("least").alias("first"))
    named = staged(of_set.join(first, "class").select("fingerprint", F.col("first.doc_id").alias("component_id"),
                                                      F.col("first.key").alias("class_key")), "named-sets")
    return (stats.join(named, "fingerprint", "left")
            .select("doc_id", "key", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    F.when(F.col("n") > 0, F.col("class_key")).otherwise(F.col("key")).alias("class_key")))
