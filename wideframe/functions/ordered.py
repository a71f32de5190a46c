"""Order statistics without a single-task window.

Several operators need a running total in value order within a group: exact
AUC (negatives scored below each score), the two-sample KS statistic (both
empirical distribution functions), fold assignment (row number within a
stratum) and exact quantiles.  A window partitioned by the group alone puts a
whole group -- and a hot group can hold a third of the rows -- into one task.

``cumulative_before`` avoids that in three steps:

1. Pre-aggregate to one row per ``(group, value)`` with summed weights, so
   repeated values (a hot value, tied scores) collapse map-side.
2. Give every distinct value a *bucket*: a deterministic, monotone function
   of the value.  For doubles it is the binary exponent and the top
   ``MANTISSA_BITS`` bits of the mantissa (2^8 buckets per power of two); for
   integers (seeded hashes) the top ``HASH_BITS`` bits.  A hot group is spread
   over many buckets, and a re-run task computes the same bucket.
3. Total each ``(group, bucket)`` -- one row per occupied bucket -- turn the
   totals into offsets with a small window per group, and finish with a
   window over ``(group, bucket)``, which holds one bucket's distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wideframe.session import cut_lineage

BUCKET = "_bucket"
MANTISSA_BITS = 8
HASH_BITS = 16
_INTEGRAL = ("tinyint", "smallint", "int", "bigint")


def value_bucket(x: Column, dtype: str) -> Column:
    """Monotone bucket of a value: equal values share a bucket, larger values never get a smaller one."""
    if dtype in _INTEGRAL:
        return F.shiftright(x.cast("long"), 64 - HASH_BITS)
    if dtype not in ("double", "float"):
        raise TypeError(f"no monotone bucket for order column of type {dtype}")
    a = F.abs(x.cast("double"))
    e0 = F.floor(F.log2(a))
    e1 = F.when(a < F.pow(F.lit(2.0), e0), e0 - 1).otherwise(e0)
    e = F.when(a >= F.pow(F.lit(2.0), e1 + 1), e1 + 1).otherwise(e1)
    sub = F.floor((a / F.pow(F.lit(2.0), e) - 1) * (1 << MANTISSA_BITS))
    k = (e + 1076) * (1 << MANTISSA_BITS) + sub + 1
    return (F.when(x == 0, F.lit(0)).when(x > 0, k).otherwise(-k)).cast("long")


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, never to be broadcast by a join.

    Size estimates leave out how often rows were exploded.  A table of
    statistics for every value of a column can so look small enough to be sent
    through the driver, while it is larger than the input.
    """
    return df.hint("shuffle_merge")


def cumulative_before(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      weights: Sequence[str], n_buckets: int | None = None,
                      aggregate: bool = True, many_groups: bool = False) -> DataFrame:
    """Per distinct ``(keys, order)``: summed weights ``w`` and ``w_before``.

    ``w_before`` is the sum of ``w`` over rows of the same keys whose order
    tuple is strictly smaller.  The order columns must be non-null; the first
    one decides the bucket.  The result also carries ``_bucket`` and, per
    weight, ``w_offset`` (the total of all earlier buckets), which
    ``order_statistics`` uses to find a rank without scanning a group.
    ``n_buckets`` is accepted for interface stability and ignored: buckets
    follow the values, not a partition count.  ``many_groups`` says that the
    number of groups grows with the rows (see ``shuffled``).
    """
    keys, order, weights = list(keys), list(order), list(weights)
    if aggregate:
        df = df.groupBy(*keys, *order).agg(*[F.sum(w).alias(w) for w in weights])
    dtype = dict(df.dtypes)[order[0]]
    bucketed = df.withColumn(BUCKET, value_bucket(F.col(order[0]), dtype))
    totals = bucketed.groupBy(*keys, BUCKET).agg(*[F.sum(w).alias(f"{w}_total") for w in weights])
    w_off = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, BUCKET,
        *[F.coalesce(F.sum(f"{w}_total").over(w_off), F.lit(0)).alias(f"{w}_offset")
          for w in weights])
    joined = bucketed.join(shuffled(offsets) if many_groups else offsets, [*keys, BUCKET])
    w_in = (Window.partitionBy(*keys, BUCKET).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1))
    return joined.select(
        *keys, *order, BUCKET, *weights, *[f"{w}_offset" for w in weights],
        *[(F.col(f"{w}_offset") + F.coalesce(F.sum(w).over(w_in), F.lit(0))).alias(f"{w}_before")
          for w in weights])


def bucket_offsets(ranked: DataFrame, keys: Sequence[str], weight: str) -> DataFrame:
    """``keys, _bucket, lo, hi``: the rank interval ``[lo, hi)`` each bucket covers."""
    return (ranked.groupBy(*keys, BUCKET)
            .agg(F.min(f"{weight}_offset").alias("lo"),
                 (F.min(f"{weight}_offset") + F.sum(weight)).alias("hi")))


def order_statistics(values: DataFrame, keys: Sequence[str], value: str,
                     probs: Sequence[float], n_buckets: int | None = None,
                     weight: str | None = None, many_groups: bool = False) -> DataFrame:
    """Exact interpolated quantiles per group: ``keys, q_index, prob, quantile, n``.

    The q quantile of the sorted non-null values ``x_0..x_{n-1}`` is the value
    at position ``q (n - 1)``, interpolated linearly between neighbours -- the
    definition shared by NumPy's default and ``percentile`` in SQL engines.
    Groups with no non-null value give no rows.  With ``weight`` the input is
    already one row per ``(keys, value)`` holding that value's multiplicity.
    The ranked distinct values are read twice (bucket spans, then the values
    at the target ranks), so they are checkpointed to the shared checkpoint
    folder once: the input is not recomputed and the lineage is cut.
    ``many_groups`` says that the number of groups grows with the rows.
    """
    keys, side = list(keys), shuffled if many_groups else lambda df: df
    v = values.where(F.col(value).isNotNull())
    if weight is None:
        v = v.select(*keys, value).withColumn("_w", F.lit(1))
    else:
        v = v.select(*keys, value, F.col(weight).alias("_w"))
    ranked = cumulative_before(v, keys, [value], ["_w"], n_buckets, aggregate=weight is None, many_groups=many_groups)
    ranked = cut_lineage(ranked)
    spans = bucket_offsets(ranked, keys, "_w")
    sizes = spans.groupBy(*keys).agg(F.max("hi").alias("n"))
    qs = F.array(*[F.struct(F.lit(i).alias("q_index"), F.lit(float(p)).alias("prob"))
                   for i, p in enumerate(probs)])
    targets = (sizes.select(*keys, "n", F.explode(qs).alias("_q"))
               .select(*keys, "n", "_q.q_index", "_q.prob")
               .withColumn("pos", F.col("prob") * (F.col("n") - 1))
               .withColumn("i_lo", F.floor("pos").cast("long"))
               .withColumn("i_hi", F.ceil("pos").cast("long")))
    need = targets.select(*keys, F.explode(F.array_distinct(F.array("i_lo", "i_hi"))).alias("idx"))
    need = need.distinct()
    located = need.join(side(spans), keys).where((F.col("idx") >= F.col("lo")) & (F.col("idx") < F.col("hi")))
    hit = (located.select(*keys, "idx", BUCKET)
           .join(side(ranked.select(*keys, BUCKET, value, "_w", "_w_before")), [*keys, BUCKET])
           .where((F.col("idx") >= F.col("_w_before")) & (F.col("idx") < F.col("_w_before") + F.col("_w")))
           .select(*keys, "idx", F.col(value).alias("_x")))
    lo = hit.withColumnRenamed("idx", "i_lo").withColumnRenamed("_x", "x_lo")
    hi = hit.withColumnRenamed("idx", "i_hi").withColumnRenamed("_x", "x_hi")
    out = targets.join(side(lo), [*keys, "i_lo"]).join(side(hi), [*keys, "i_hi"])
    frac = F.col("pos") - F.col("i_lo")
    quant = F.when(F.col("i_lo") == F.col("i_hi"), F.col("x_lo")).otherwise(
        F.col("x_lo") + frac * (F.col("x_hi") - F.col("x_lo")))
    return out.select(*keys, "q_index", "prob", quant.alias("quantile"), "n")
