"""Grouped ranking metrics as DataFrame expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideframe.functions.ordered import cumulative_before


def grouped_auc(df: DataFrame, keys: Sequence[str], score: str, label: str,
                n_buckets: int | None = None) -> DataFrame:
    """Exact ROC AUC per group, ties counting one half.

    ``AUC = sum over positives of (negatives scored lower + half the tied
    negatives) / (P N)``, null when a group lacks either class.  Rows with a
    null score or label are left out.  Output: ``keys, n_pos, n_neg, auc``.
    """
    keys = list(keys)
    pairs = (df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
             .select(*keys, F.col(score).cast("double").alias("_s"),
                     (F.col(label) == 1).cast("long").alias("_pos"),
                     (F.col(label) != 1).cast("long").alias("_neg")))
    return auc_of_counts(pairs, keys)


def auc_of_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`grouped_auc` of rows that stand for ``_pos`` positives and ``_neg`` negatives with the score ``_s``."""
    keys = list(keys)
    ranked = cumulative_before(counts, keys, ["_s"], ["_pos", "_neg"])
    agg = ranked.groupBy(*keys).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg") / 2.0)).alias("_num"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return agg.select(*keys, "n_pos", "n_neg", auc.alias("auc"))


def penalised_loss(cv: str | Column, train: str | Column) -> Column:
    """Tuning loss: held-out AUC shortfall plus twice the gap to the in-fold AUC."""
    cv = F.col(cv) if isinstance(cv, str) else cv
    train = F.col(train) if isinstance(train, str) else train
    return (1 - cv) + 2 * F.abs(cv - train)


def ks_pvalue(d: str | Column, n: str | Column, m: str | Column, terms: int = 100) -> Column:
    """Asymptotic two-sample KS p-value.

    ``e = sqrt(n m / (n + m))``, ``L = (e + 0.12 + 0.11 / e) D``,
    ``p = 2 sum_{j=1..terms} (-1)^(j-1) exp(-2 j^2 L^2)`` clamped to [0, 1],
    and 1 when ``L < 0.2``.
    """
    d = F.col(d) if isinstance(d, str) else d
    n = (F.col(n) if isinstance(n, str) else n).cast("double")
    m = (F.col(m) if isinstance(m, str) else m).cast("double")
    e = F.sqrt(n * m / (n + m))
    lam = (e + 0.12 + 0.11 / e) * d
    series = F.aggregate(F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0), lambda total, j: total
                         + F.when(j % 2 == 1, 1.0).otherwise(-1.0) * F.exp(-2.0 * j * j * lam * lam))
    p = F.least(F.greatest(2 * series, F.lit(0.0)), F.lit(1.0))
    return F.when(d.isNull() | (n == 0) | (m == 0), F.lit(None).cast("double")) \
        .when(lam < 0.2, F.lit(1.0)).otherwise(p)
