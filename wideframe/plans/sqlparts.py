"""Building blocks of the reference SQL statements (DuckDB dialect) that state what the jobs return.

The statements read the raw tables as views under their table names.  They
are written for clarity, not speed, and serve as independent statements of
the jobs' results in the tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from wideframe.sources.tables import FEATURES


def _clean(c: str) -> str:
    """NaN as NULL.  (DuckDB's ``isnan`` misses some NaN bit patterns read from Parquet.)"""
    return f"CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END AS {c}"


def current(table: str, features: Sequence[str] = FEATURES, target: bool = True, extra: Sequence[str] = ()) -> str:
    """Latest version per id of a raw table, NaN as NULL."""
    cols = ["id_code", "snapshot_at", *extra]
    if target and table == "train_rows":
        cols.append("target")
    sel = ", ".join(cols + [_clean(c) for c in features])
    return (f"SELECT {sel} FROM (SELECT *, row_number() OVER (PARTITION BY id_code ORDER BY snapshot_at DESC) "
            f"AS _rn FROM {table}) WHERE _rn = 1")


def pooled(features: Sequence[str] = FEATURES) -> str:
    """Current train rows (is_train 1) stacked on current test rows (0, target NULL)."""
    f = ", ".join(features)
    sep = ", " if features else ""
    return (f"SELECT id_code, 1 AS is_train, target{sep}{f} FROM ({current('train_rows', features)}) UNION ALL "
            f"SELECT id_code, 0 AS is_train, CAST(NULL AS INTEGER) AS target{sep}{f} "
            f"FROM ({current('test_rows', features, False)})")


def latest_scores(where: str = "TRUE") -> str:
    return (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, repeat, kind, id_code "
            f"ORDER BY written_at DESC) AS _rn FROM run_predictions WHERE {where}) WHERE _rn = 1")


def labels() -> str:
    return f"SELECT id_code, target FROM ({current('train_rows', [])})"


def auc(pairs: str, keys: Sequence[str], score: str = "prediction", label: str = "target") -> str:
    """Exact AUC per group over a pairs relation with non-null score and label."""
    k = ", ".join(keys)
    return f"""SELECT {k}, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0
       THEN sum(pos * (coalesce(neg_below, 0) + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM (
  SELECT *, sum(neg) OVER (PARTITION BY {k} ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below
  FROM (SELECT {k}, {score} AS s, sum(CASE WHEN {label} = 1 THEN 1 ELSE 0 END) AS pos,
               sum(CASE WHEN {label} = 1 THEN 0 ELSE 1 END) AS neg
        FROM ({pairs}) WHERE {score} IS NOT NULL AND {label} IS NOT NULL GROUP BY {k}, {score}))
GROUP BY {k}"""


def unpivot(relation: str, keep: Sequence[str], columns: Sequence[str], name: str = "feature",
            value: str = "value") -> str:
    """Long form keeping NULL values: one row per input row and column."""
    k = ", ".join(keep) + ", " if keep else ""
    names = ", ".join(f"'{c}'" for c in columns)
    vals = ", ".join(f"CAST({c} AS DOUBLE)" for c in columns)
    return f"SELECT {k}unnest([{names}]) AS {name}, unnest([{vals}]) AS {value} FROM ({relation})"
