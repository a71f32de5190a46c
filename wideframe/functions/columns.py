"""Column-expression helpers shared by the feature operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def edges_below(x: Column, edges: Sequence[float], inclusive: bool = False) -> Column:
    """Number of sorted ``edges`` strictly below ``x`` (or at most ``x``), as a balanced CASE tree.

    Binary search over literal edges keeps the per-value cost at about
    ``log2(len(edges))`` comparisons inside generated code.  Repeated edges are
    allowed.  A null ``x`` gives null.
    """
    edges = list(edges)

    def lower_bound(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        e = F.lit(float(edges[mid]))
        go_right = (x >= e) if inclusive else (x > e)
        return F.when(go_right, lower_bound(mid + 1, hi)).otherwise(lower_bound(lo, mid))

    return F.when(x.isNotNull(), lower_bound(0, len(edges))).cast("int")


def one_row(df: DataFrame) -> dict:
    """Collect a one-row statistics frame (bounded by the number of columns) as a dict."""
    rows = df.collect()
    return rows[0].asDict() if rows else {}


def explode_structs(df: DataFrame, keep: Sequence[str], structs: Sequence[Column]) -> DataFrame:
    """One output row per struct: ``keep`` columns plus the struct's fields."""
    return df.select(*keep, F.explode(F.array(*structs)).alias("_s")).select(*keep, "_s.*")


def feature_columns(df: DataFrame, deny: Sequence[str] = ("id_code", "target", "is_train")) -> list[str]:
    """All columns but a deny-list, in schema order (never set order)."""
    deny = set(deny)
    return [c for c in df.columns if c not in deny]


def utc_date(column: str) -> Column:
    """Date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(column)) / 86_400).cast("int"))
