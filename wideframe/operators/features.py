"""Row-wise and per-column features of the 200-feature table.

Statistics a feature needs from the whole table (means, ranges, quantile
edges) are fitted with one aggregation and collected as a small, fixed-size
row -- one value per feature -- and then applied as literal expressions in a
single projection, so the transform itself is a narrow, code-generated map.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wideframe.functions.columns import edges_below, explode_structs, one_row
from wideframe.functions.ordered import order_statistics
from wideframe.operators.profile import collect_stats, value_counts

CHOSEN = ["var_6", "var_34", "var_53", "var_22", "var_174", "var_99", "var_12",
          "var_81", "var_68", "var_108", "var_126", "var_33", "var_139"]
"""The 13 columns used for group statistics and pair features."""

MODULI = [0.05, 0.1, 0.2]


def to_long(df: DataFrame, keep: Sequence[str], columns: Sequence[str],
            name: str = "feature", value: str = "value") -> DataFrame:
    return df.unpivot(list(keep), list(columns), name, value)


def fill_nulls(df: DataFrame, features: Sequence[str], keep: Sequence[str], fill: float = 0.0) -> DataFrame:
    """Long rows ``keep, feature, value`` with null and NaN replaced by ``fill``."""
    wide = df.select(*keep, *[F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")),
                                         F.lit(fill)).alias(c) for c in features])
    return to_long(wide, keep, features)


def impute_from_key(df: DataFrame, column: str, key: Sequence[str]) -> DataFrame:
    """Fill a null ``column`` where its key has exactly one distinct known value.

    Keys with a null part fill nothing.  Output: the input columns with
    ``column`` filled and a boolean ``imputed``.
    """
    key = list(key)
    known = df.where(F.col(column).isNotNull())
    for k in key:
        known = known.where(F.col(k).isNotNull())
    single = (known.groupBy(*key).agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
              .where(F.col("_lo") == F.col("_hi")).select(*key, F.col("_lo").alias("_fill")))
    joined = df.join(single, key, "left")
    imputed = F.col(column).isNull() & F.col("_fill").isNotNull()
    return joined.select(*[c for c in df.columns if c != column],
                         F.coalesce(F.col(column), F.col("_fill")).alias(column),
                         imputed.alias("imputed"))


def scale_stats(df: DataFrame, features: Sequence[str]) -> dict:
    st = collect_stats(df, features, {"mean": F.avg, "std": F.stddev_pop})
    return {f"{c}__{k}": st.get(c, {}).get(k) for c in features for k in ("mean", "std")}


def standard_scale(df: DataFrame, features: Sequence[str], keep: Sequence[str],
                   divisor: float = 3.0, stats: dict | None = None, long: bool = False) -> DataFrame:
    """``(x - mean) / std / divisor`` per feature with population std; constant columns give 0.

    Wide output keeps one column per feature; ``long=True`` returns
    ``keep, feature, value`` from one unpivot joined to the per-feature
    statistics table.
    """
    st = stats or scale_stats(df, features)
    if long:
        table = feature_table(df.sparkSession, [(c, st[f"{c}__mean"], st[f"{c}__std"]) for c in features],
                              "feature string, _mu double, _sd double")
        lv = long_values(df, features, keep, "feature").join(table, "feature")
        v = F.when(F.col("value").isNull(), F.lit(None)).when(F.col("_sd") == 0, F.lit(0.0)).otherwise(
            (F.col("value") - F.col("_mu")) / F.col("_sd") / F.lit(divisor))
        return lv.select(*keep, "feature", v.cast("double").alias("value"))
    cols = []
    for c in features:
        mean, std = st[f"{c}__mean"], st[f"{c}__std"]
        if mean is None or std is None or std == 0:
            e = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            e = (F.col(c) - F.lit(mean)) / F.lit(std) / F.lit(divisor)
        cols.append(e.alias(c))
    return df.select(*keep, *cols)


def row_stats(df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Per-row sum, min, max, sample std and var, mean, median and spread of known values."""
    vals = F.array_compact(F.array(*[F.col(c) for c in features]))
    staged = df.select(*keep, vals.alias("_v"))
    n = F.size("_v")
    total = F.aggregate("_v", F.lit(0.0), lambda a, x: a + x)
    staged = staged.select(*keep, "_v", n.alias("_n"), total.alias("_sum"),
                           F.array_sort("_v").alias("_sorted"))
    mean = F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n"))
    staged = staged.withColumn("_mean", mean)
    ss = F.aggregate("_v", F.lit(0.0), lambda a, x: a + (x - F.col("_mean")) * (x - F.col("_mean")))
    var = F.when(F.col("_n") > 1, ss / (F.col("_n") - 1))
    lo_i = F.floor((F.col("_n") - 1) / 2).cast("int") + 1
    hi_i = F.ceil((F.col("_n") - 1) / 2).cast("int") + 1
    median = F.when(F.col("_n") > 0, (F.element_at("_sorted", lo_i) + F.element_at("_sorted", hi_i)) / 2)
    mn = F.when(F.col("_n") > 0, F.element_at("_sorted", 1))
    mx = F.when(F.col("_n") > 0, F.element_at("_sorted", F.col("_n")))
    return staged.select(
        *keep, F.col("_sum").alias("sum_col"), mn.alias("min_col"), mx.alias("max_col"),
        F.sqrt(var).alias("std_col"), var.alias("var_col"), F.col("_mean").alias("mean_col"),
        median.alias("median_col"), F.abs(mx - mn).alias("spread_col"))


def range_stats(df: DataFrame, features: Sequence[str]) -> dict:
    st = collect_stats(df, features, {"lo": F.min, "hi": F.max})
    return {f"{c}__{k}": st.get(c, {}).get(k) for c in features for k in ("lo", "hi")}


def equal_width_edges(lo: float | None, hi: float | None, bins: int) -> list[float]:
    """Inner edges ``lo + i (hi - lo) / bins`` for i = 1..bins-1; none when lo equals hi."""
    if lo is None or hi is None or lo == hi:
        return []
    return [lo + i * (hi - lo) / bins for i in range(1, bins)]


def bin_by_edges(df: DataFrame, edges: dict[str, list[float]], keep: Sequence[str],
                 name: str = "column_name", out: str = "bin") -> DataFrame:
    """Long rows ``keep, column, bin`` where bin counts the column's edges strictly below x."""
    table = feature_table(df.sparkSession, [(c, [float(v) for v in e]) for c, e in edges.items()],
                          f"{name} string, _edges array<double>")
    long = long_values(df, list(edges), keep, name).join(table, name)
    b = F.size(F.filter("_edges", lambda e: e < F.col("value")))
    return long.select(*keep, name, F.when(F.col("value").isNotNull(), b).cast("int").alias(out))


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Number of inner edges ``lo + i (hi - lo) / bins`` (i = 1..bins-1) strictly below x.

    An arithmetic first guess is corrected against the two neighbouring edges,
    computed with the same floating-point steps as the edge definition, so
    values on an edge land exactly as the right-closed rule says.  When
    ``lo = hi`` every value is in bin 0.
    """
    span = hi - lo

    def edge(i: Column) -> Column:
        return lo + (i.cast("double") * span) / F.lit(float(bins))

    guess = F.least(F.greatest(F.ceil((x - lo) / span * bins) - 1, F.lit(0)), F.lit(bins - 1)).cast("int")
    down = F.when((guess >= 1) & (edge(guess) >= x), guess - 1).otherwise(guess)
    up = F.when((down <= bins - 2) & (edge(down + 1) < x), down + 1).otherwise(down)
    return F.when(x.isNull(), F.lit(None)).when(span == 0, F.lit(0)).otherwise(up).cast("int")


def feature_table(spark, rows: list[tuple], schema: str) -> DataFrame:
    """A small per-feature parameter table (one row per feature), broadcast to the long rows."""
    return F.broadcast(spark.createDataFrame(rows, schema))


def long_values(df: DataFrame, features: Sequence[str], keep: Sequence[str], name: str = "column_name") -> DataFrame:
    return df.select(*keep, *features).unpivot(list(keep), list(features), name, "value")


def equal_width_bins(df: DataFrame, features: Sequence[str], keep: Sequence[str], bins: int = 50) -> DataFrame:
    """Right-closed equal-width bins over each feature's range; the minimum is in bin 0.

    Values are unpivoted once and joined to the per-feature range table, so a
    single small expression bins every feature.
    """
    st = range_stats(df, features)
    ranges = feature_table(df.sparkSession, [(c, st[f"{c}__lo"], st[f"{c}__hi"]) for c in features],
                           "column_name string, lo double, hi double")
    long = long_values(df, features, keep).join(ranges, "column_name")
    return long.select(*keep, "column_name", equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin"))


def quantile_edges(df: DataFrame, features: Sequence[str], bins: int = 10) -> dict[str, list[float]]:
    """Exact interpolated quantile edges k/bins, k = 1..bins-1, per feature (repeats kept)."""
    probs = [k / bins for k in range(1, bins)]
    q = order_statistics(value_counts(df, features), ["column_name"], "value", probs, weight="cnt")
    edges: dict[str, list[float]] = {c: [] for c in features}
    for r in q.orderBy("column_name", "q_index").collect():
        edges[r["column_name"]].append(r["quantile"])
    return edges


def approx_quantile_edges(df: DataFrame, features: Sequence[str], bins: int = 10,
                          accuracy: int = 10000) -> dict[str, list[float]]:
    """Quantile edges from bounded-memory sketches; rank error about 1 / accuracy."""
    probs = [k / bins for k in range(1, bins)]
    row = one_row(df.agg(*[F.percentile_approx(c, probs, accuracy).alias(c) for c in features]))
    return {c: (list(row[c]) if row[c] is not None else []) for c in features}


def quantile_bins(df: DataFrame, features: Sequence[str], keep: Sequence[str], bins: int = 10,
                  approximate: bool = False) -> DataFrame:
    edges = (approx_quantile_edges if approximate else quantile_edges)(df, features, bins)
    return bin_by_edges(df, edges, keep)


def modulo_features(df: DataFrame, features: Sequence[str], keep: Sequence[str],
                    moduli: Sequence[float] = MODULI) -> DataFrame:
    """Non-negative remainder ``x - m trunc(x / m)`` (exact; plus m when negative) per feature and modulus."""
    long = long_values(df, features, keep).select(
        *keep, "column_name", "value", F.explode(F.array(*[F.lit(float(m)) for m in moduli])).alias("modulus"))
    r = F.col("value") % F.col("modulus")
    return long.select(*keep, "column_name", "modulus", F.when(r < 0, r + F.col("modulus")).otherwise(r).alias("value"))


def pairwise_products(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``a * b`` for every unordered pair, a before b; no squares."""
    structs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                        (F.col(a) * F.col(b)).alias("product"))
               for i, a in enumerate(columns) for b in columns[i + 1:]]
    return explode_structs(df, keep, structs)


def pairwise_sum_diff(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``a - b`` and ``a + b`` for every ordered pair of different columns."""
    structs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                        (F.col(a) - F.col(b)).alias("diff"), (F.col(a) + F.col(b)).alias("total"))
               for a in columns for b in columns if a != b]
    return explode_structs(df, keep, structs)


def sorted_row_profile(df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Each row's known values sorted ascending as ``(position, value)`` rows."""
    vals = F.array_sort(F.array_compact(F.array(*[F.col(c) for c in features])))
    return df.select(*keep, F.posexplode(vals).alias("position", "value")) \
        .withColumn("position", F.col("position").cast("int"))


def bin_frequency_rank(df: DataFrame, features: Sequence[str], keep: Sequence[str], bins: int = 50) -> DataFrame:
    """Each value's equal-width bin and that bin's 0-based rank by row count, rarest first.

    All ``bins`` bins take part, empty ones with count 0; ties go by bin number.
    The rank table has ``features x bins`` rows, a bound fixed by the
    parameters, so it is broadcast to the rows.
    """
    binned = equal_width_bins(df, features, keep, bins)
    spark = df.sparkSession
    grid = spark.createDataFrame([(c, b) for c in features for b in range(bins)],
                                 "column_name string, bin int")
    counts = binned.where(F.col("bin").isNotNull()).groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    full = grid.join(counts, ["column_name", "bin"], "left").fillna(0, ["n"])
    w = Window.partitionBy("column_name").orderBy("n", "bin")
    ranks = full.select("column_name", "bin", (F.row_number().over(w) - 1).cast("int").alias("rerank"))
    return binned.join(F.broadcast(ranks), ["column_name", "bin"], "left") \
        .select(*keep, "column_name", "bin", "rerank")
