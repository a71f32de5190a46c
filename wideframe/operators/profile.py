"""Column profiles of wide tables: nulls, distinct values, moments, quantiles, types.

Moments (count, mean, std, min, max) are one wide aggregation over the table:
one scan and one partial-aggregation buffer per column, so the rows are never
multiplied.  Distinct values and quantiles need the values themselves; for
those the table is unpivoted to ``(column, value)`` and immediately
pre-aggregated to one row per distinct value, so a hot value collapses
map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideframe.functions.ordered import order_statistics


def long_stats(df: DataFrame, columns: Sequence[str], stats: dict, name_col: str = "column_name") -> DataFrame:
    """Per-column statistics from one unpivot and one grouped aggregation.

    ``stats`` maps output names to functions of the value column.  The
    unpivot is consumed by the partial aggregation in the same stage, so the
    rows are not materialised 200 times; the shuffle holds one partial row per
    column and task.  Compared with one aggregate per column and statistic,
    the generated code stays small however many columns there are.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]) \
        .unpivot([], list(columns), name_col, "_x")
    return long.groupBy(name_col).agg(*[f(F.col("_x")).alias(k) for k, f in stats.items()])


def collect_stats(df: DataFrame, columns: Sequence[str], stats: dict) -> dict:
    """``{column: {stat: value}}`` from ``long_stats``, collected (one row per column)."""
    return {r["column_name"]: r.asDict() for r in long_stats(df, columns, stats).collect()}


def _stack(one_row: DataFrame, names: Sequence[str], fields: Sequence[str],
           name_col: str = "column_name") -> DataFrame:
    """Turn a one-row frame with columns ``<name>__<field>`` into one row per name."""
    structs = [F.struct(F.lit(n).alias(name_col),
                        *[F.col(f"`{n}__{f}`").alias(f) for f in fields]) for n in names]
    return one_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def value_counts(df: DataFrame, columns: Sequence[str], name_col: str = "column_name",
                 value_col: str = "value") -> DataFrame:
    """``(column, value, cnt)`` for every distinct non-null value of the numeric columns."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]) \
        .unpivot([], list(columns), name_col, value_col)
    return (long.where(F.col(value_col).isNotNull())
            .groupBy(name_col, value_col).agg(F.count(F.lit(1)).alias("cnt")))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, n_rows, n_null`` in one pass; NaN counts as null."""
    return long_stats(df, columns, {"n_rows": lambda x: F.count(F.lit(1)),
                                    "n_null": lambda x: F.count_if(x.isNull() | F.isnan(x))})


def column_cardinality(df: DataFrame, numeric: Sequence[str], other: Sequence[str] = (),
                       name_col: str = "param", out_col: str = "nmods") -> DataFrame:
    """Exact distinct non-null values per column (-0.0 equals 0.0, NaN is null)."""
    parts = []
    if numeric:
        vc = value_counts(df, numeric, name_col)
        parts.append(vc.groupBy(name_col).agg(F.count(F.lit(1)).alias(out_col)))
        missing = df.sparkSession.createDataFrame([(c,) for c in numeric], f"{name_col} string")
        parts[-1] = missing.join(parts[-1], name_col, "left").select(
            name_col, F.coalesce(F.col(out_col), F.lit(0)).alias(out_col))
    for c in other:
        parts.append(df.select(F.lit(c).alias(name_col),
                               F.countDistinct(F.col(c)).alias(out_col)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_column_cardinality(df: DataFrame, numeric: Sequence[str], other: Sequence[str] = (),
                              rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column, one pass.

    Numeric columns share one unpivot and one grouped sketch aggregation
    (NaN as null, -0.0 as 0.0); other columns get one sketch each.
    """
    est = long_stats(df, numeric, {"nmods_est": lambda x: F.approx_count_distinct(
        F.nanvl(x, F.lit(None).cast("double")) + F.lit(0.0), rsd).cast("double")}, "param")
    for c in other:
        est = est.unionByName(df.select(F.lit(c).alias("param"),
                                        F.approx_count_distinct(F.col(c), rsd).cast("double").alias("nmods_est")))
    return est


MOMENTS = {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, count, mean, std, min, max`` over non-null values, one pass."""
    return long_stats(df, columns, MOMENTS)


def quartiles(df: DataFrame, columns: Sequence[str], probs=(0.25, 0.5, 0.75),
              names=("p25", "p50", "p75")) -> DataFrame:
    """Exact interpolated quantiles per column, pivoted to one row per column."""
    vc = value_counts(df, columns)
    q = order_statistics(vc, ["column_name"], "value", list(probs), weight="cnt")
    return q.groupBy("column_name").pivot("q_index", list(range(len(probs)))).agg(F.first("quantile")) \
        .select("column_name", *[F.col(str(i)).alias(n) for i, n in enumerate(names)])


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every column."""
    m = moments(df, columns)
    q = quartiles(df, columns)
    return m.join(q, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def approx_describe_columns(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """As ``describe_columns`` with quartiles from bounded-memory quantile sketches."""
    st = long_stats(df, columns, dict(MOMENTS, q=lambda x: F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)))
    return st.select("column_name", "count", "mean", "std", "min",
                     F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                     F.col("q")[2].alias("p75"), "max")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Nulls, distinct values, mean, std, min, exact median and max of every column."""
    m = long_stats(df, columns, {"n_rows": lambda x: F.count(F.lit(1)), "n_known": F.count, "mean": F.avg,
                                 "std": F.stddev_samp, "min": F.min, "max": F.max})
    vc = value_counts(df, columns)
    nmods = vc.groupBy("column_name").agg(F.count(F.lit(1)).alias("nmods"))
    med = order_statistics(vc, ["column_name"], "value", [0.5], weight="cnt") \
        .select("column_name", F.col("quantile").alias("p50"))
    return (m.join(nmods, "column_name", "left").join(med, "column_name", "left")
            .select("column_name", "n_rows", (F.col("n_rows") - F.col("n_known")).alias("n_null"),
                    F.coalesce(F.col("nmods"), F.lit(0)).alias("nmods"),
                    "mean", "std", "min", "p50", "max"))


INT_RANGES = [("byte", -128, 127), ("short", -32768, 32767), ("int", -2147483648, 2147483647)]
FLOAT_MAX = 3.4028235e38


def downcast_plan(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Narrowest type per column whose range strictly contains its min and max.

    Integers step through byte, short, int and long; doubles stop at float,
    since half precision loses digits the features carry.
    """
    types = dict(df.dtypes)
    st = long_stats(df, columns, {"min": F.min, "max": F.max})
    src = df.sparkSession.createDataFrame([(c, types[c]) for c in columns], "column_name string, source_type string")
    st = F.broadcast(src).join(st, "column_name", "left")
    lo, hi = F.col("min"), F.col("max")
    int_choice = F.lit("long")
    for name, a, b in reversed(INT_RANGES):
        int_choice = F.when((lo > a) & (hi < b), F.lit(name)).otherwise(int_choice)
    float_choice = F.when((lo > -FLOAT_MAX) & (hi < FLOAT_MAX), F.lit("float")).otherwise(F.lit("double"))
    is_int = F.col("source_type").isin("tinyint", "smallint", "int", "bigint")
    chosen = (F.when(lo.isNull() | hi.isNull(), F.col("source_type"))
              .when(is_int, int_choice).otherwise(float_choice))
    return st.select("column_name", "source_type", "min", "max", chosen.alias("chosen_type"))


def apply_downcast(df: DataFrame, plan_rows: Sequence) -> DataFrame:
    """Cast each column of ``df`` to its chosen type (plan rows collected from ``downcast_plan``)."""
    chosen = {r["column_name"]: r["chosen_type"] for r in plan_rows}
    return df.select(*[F.col(c).cast(chosen[c]).alias(c) if c in chosen else F.col(c)
                       for c in df.columns])


def low_cardinality(cardinality: DataFrame, features: Sequence[str], k: int = 28) -> DataFrame:
    """The k features with the fewest distinct values, ties by column number."""
    num = F.regexp_extract("param", r"(\d+)$", 1).cast("int")
    ranked = (cardinality.where(F.col("param").isin(list(features)))
              .withColumn("_num", num))
    from pyspark.sql import Window
    w = Window.orderBy("nmods", "_num")
    return (ranked.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))
            .where(F.col("rank") < k)
            .select("rank", F.col("param").alias("column_name"), "nmods"))
