"""Exact search for the vectors with the largest inner products.

Queries and candidates are packed in blocks, and each block of queries meets
each block of candidates.  There, candidates lie dimension by dimension.
Products are summed up over a few dimensions at a time; what the remaining
dimensions can still add is bounded by the lengths of both remainders.
Candidates that can no longer reach the best are dropped and the others moved
together, so later dimensions are read for few of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wideframe.session import shuffle_partitions

#: Dimensions summed up between two cuts, and vectors in a block.
STEP, BLOCK = 8, 2_048


def best_of(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, ids: np.ndarray, k: int,
            own: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and products of the ``k`` best columns with other ids than ``own``, ties to smaller ids.

    ``columns`` has a row for each dimension; ``rest[s]`` has the length of
    each column's remainder from dimension ``s * STEP`` on.
    """
    alive = np.flatnonzero(ids != own)
    total = np.zeros(len(alive))
    for s, at in enumerate(range(0, len(query), STEP)):
        part = columns[at:at + STEP]
        total = total + query[at:at + STEP] @ (part if len(alive) == part.shape[1] else part[:, alive])
        if at + STEP < len(query) and len(alive) > k:
            reach = np.linalg.norm(query[at + STEP:]) * rest[s + 1][alive] * (1 + 1e-9) + 1e-6
            least = np.partition(total - reach, len(alive) - k)[len(alive) - k]
            near = total + reach >= least
            alive, total = alive[near], total[near]
    order = np.lexsort((ids[alive], -total))[:k]
    return alive[order], total[order]


def _packed(vectors: DataFrame, prefix: str) -> DataFrame:
    """Blocks of vectors of one dimension: ``<prefix>_ids`` and ``<prefix>_values`` as packed arrays."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, own in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(own), BLOCK):
                    part = own.iloc[at:at + BLOCK]
                    yield pd.DataFrame({"dim": [dim], "ids": [part["id"].to_numpy(np.int64).tobytes()],
                                        "values": [np.stack(part["vector"]).astype(float).tobytes()]})

    return vectors.mapInPandas(pack, "dim int, ids binary, values binary").select(
        "dim", F.col("ids").alias(f"{prefix}_ids"), F.col("values").alias(f"{prefix}_values"))


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` candidates with the largest inner products: ``query_id``, ``rank``, ``id``, ``score``.

    Both tables have ``id`` and ``vector``.  A candidate with the query's own
    id is left out; ties go to smaller ids.  Repeated rows count once: where an
    id has several vectors, on either side, the largest product stands.  Vectors that are null, empty or
    hold null or non-finite values take no part, and vectors only meet others
    of their dimension.  Products of whole numbers are exact up to 2^53.
    """
    def valid(df: DataFrame) -> DataFrame:
        ok = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).where("size(vector) > 0").where(ok)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, q_ids, q_values, c_ids, c_values in batch.itertuples(index=False):
                ids = np.frombuffer(c_ids, dtype=np.int64)
                columns = np.ascontiguousarray(np.frombuffer(c_values).reshape(-1, dim).T)
                rest = np.sqrt(np.array([(columns[at:] ** 2).sum(axis=0) for at in range(0, dim, STEP)]))
                most = int(np.unique(ids, return_counts=True)[1].max())  # rows of one id
                found = []
                for q, query in zip(np.frombuffer(q_ids, dtype=np.int64), np.frombuffer(q_values).reshape(-1, dim)):
                    at, score = best_of(query, columns, rest, ids, k * most, q)
                    found.append(pd.DataFrame({"query_id": q, "id": ids[at], "score": score}).drop_duplicates("id")[:k])
                yield pd.concat(found)

    # Every block of queries against every block of candidates is the search itself: rows are packed by thousands.
    # Candidates are dealt out by a salt, and each block of queries goes to every salt.
    salts = shuffle_partitions(queries.sparkSession)
    blocks = (_packed(valid(queries).coalesce(max(1, queries.rdd.getNumPartitions() // 8)), "q")
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    pairs = (_packed(valid(candidates), "c").withColumn("salt", F.pmod(F.xxhash64("c_ids"), F.lit(salts)).cast("int"))
             .join(blocks, ["dim", "salt"]).select("dim", "q_ids", "q_values", "c_ids", "c_values"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.mapInPandas(compare, "query_id long, id long, score double")
            .groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score"))
