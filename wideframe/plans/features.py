"""Feature jobs over the pooled current rows of a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.operators import features as feat
from wideframe.operators import groups, profile
from wideframe.session import work_folder
from wideframe.sources.current import pooled_current
from wideframe.plans import sqlparts as _q
from wideframe.sources.tables import FEATURES

KEEP = ["id_code", "is_train"]


def fill_null_features(spark: SparkSession, base: str) -> DataFrame:
    """Every feature value of the pooled current rows with missing values replaced by zero."""
    pooled = pooled_current(spark, base)
    return feat.fill_nulls(pooled, FEATURES, ["id_code", "is_train"]).select(
        "id_code", "feature", F.col("is_train").cast("int"), "value")


IMPUTE_COLUMN = "var_68"
IMPUTE_KEY = ["var_43", "var_59"]


def impute_from_key(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fill missing var_68 from rows sharing (var_43, var_59) where that key has one known value.

    Null counts before and after are written as a small report.
    """
    pooled = pooled_current(spark, base, [IMPUTE_COLUMN, *IMPUTE_KEY])
    filled = feat.impute_from_key(pooled, IMPUTE_COLUMN, IMPUTE_KEY).select("id_code", IMPUTE_COLUMN, "imputed")
    out = out or work_folder(spark, "impute")
    filled.write.mode("overwrite").parquet(f"{out}/imputed")
    result = spark.read.parquet(f"{out}/imputed")
    result.agg(F.count_if(F.col(IMPUTE_COLUMN).isNull() | F.col("imputed")).alias("nulls_before"),
               F.count_if(F.col(IMPUTE_COLUMN).isNull()).alias("nulls_after")) \
        .write.mode("overwrite").json(f"{out}/null_report")
    return result


def standard_scale(spark: SparkSession, base: str) -> DataFrame:
    """Features standardised over pooled current rows (population std) and divided by three, long form."""
    pooled = pooled_current(spark, base)
    scaled = feat.standard_scale(pooled, FEATURES, KEEP, long=True)
    return scaled.select("id_code", "feature", F.col("is_train").cast("int"), "value")


def row_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-row sum, min, max, std, variance, mean, median and spread across the 200 features."""
    return feat.row_stats(pooled_current(spark, base), FEATURES, ["id_code"])


def equal_width_bins(spark: SparkSession, base: str) -> DataFrame:
    """Each feature value's bin among 50 right-closed equal-width bins over the pooled range."""
    return feat.equal_width_bins(pooled_current(spark, base), FEATURES, ["id_code"])


def quantile_bins(spark: SparkSession, base: str) -> DataFrame:
    """Each feature value's decile from exact interpolated quantile edges (repeated edges kept)."""
    return feat.quantile_bins(pooled_current(spark, base), FEATURES, ["id_code"])


def approx_quantile_bins(spark: SparkSession, base: str) -> DataFrame:
    """Deciles from sketch quantile edges with rank error far below 1%."""
    return feat.quantile_bins(pooled_current(spark, base), FEATURES, ["id_code"], approximate=True)


def modulo_features(spark: SparkSession, base: str) -> DataFrame:
    """Non-negative remainder of every feature value by 0.05, 0.1 and 0.2."""
    return feat.modulo_features(pooled_current(spark, base), FEATURES, ["id_code"])


def pairwise_products(spark: SparkSession, base: str) -> DataFrame:
    """Products of each unordered pair of the 13 chosen features."""
    return feat.pairwise_products(pooled_current(spark, base, feat.CHOSEN), feat.CHOSEN, ["id_code"])


def pairwise_sum_diff(spark: SparkSession, base: str) -> DataFrame:
    """Difference and sum of each ordered pair of different chosen features."""
    return feat.pairwise_sum_diff(pooled_current(spark, base, feat.CHOSEN), feat.CHOSEN, ["id_code"])


def sorted_row_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each row's known feature values sorted ascending as (position, value) rows."""
    return feat.sorted_row_profile(pooled_current(spark, base), FEATURES, ["id_code"])


def bin_frequency_rank(spark: SparkSession, base: str) -> DataFrame:
    """Each value's equal-width bin and that bin's rank by row count, rarest first, among all 50 bins."""
    return feat.bin_frequency_rank(pooled_current(spark, base), FEATURES, ["id_code"])


GROUP_KEY = "var_68"
AGG_MAPPING = {c: ["min", "max", "median", "mean", "var", "std"] for c in ["var_0", "var_1", "var_2"]}


def group_agg_dict(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of var_0..var_2 per distinct var_68 value, named column_key_function."""
    pooled = pooled_current(spark, base, [GROUP_KEY, *AGG_MAPPING])
    return groups.group_agg(pooled, GROUP_KEY, AGG_MAPPING)


def group_stat_features(spark: SparkSession, base: str) -> DataFrame:
    """For each of the 13 chosen columns as key, statistics of all 13 over rows sharing the key value."""
    pooled = pooled_current(spark, base, feat.CHOSEN)
    return groups.group_stat_features(pooled, feat.CHOSEN)


def _low_cardinality_names(pooled: DataFrame) -> list[str]:
    card = profile.column_cardinality(pooled, FEATURES)
    return [r["column_name"] for r in profile.low_cardinality(card, FEATURES, 28).orderBy("rank").collect()]


def count_encode(spark: SparkSession, base: str) -> DataFrame:
    """For each of the 28 lowest-cardinality features: pooled rows sharing the row's value."""
    pooled = pooled_current(spark, base)
    return groups.count_encode(pooled, _low_cardinality_names(pooled))


def count_density_group(spark: SparkSession, base: str) -> DataFrame:
    """Density group of each row's value count, from an equal-width histogram of the counts."""
    pooled = pooled_current(spark, base)
    enc = groups.count_encode(pooled, _low_cardinality_names(pooled))
    return groups.count_density_group(enc)


def histogram_delta(spark: SparkSession, base: str) -> DataFrame:
    """Histogram of each count feature: bin sizes, first difference and size divided by bin number."""
    pooled = pooled_current(spark, base)
    enc = groups.count_encode(pooled, _low_cardinality_names(pooled))
    return groups.count_histograms(enc)[1]


def curve_features(spark: SparkSession, base: str) -> DataFrame:
    """Quintic smoothing-spline integral, residual and slopes of each row's sorted values."""
    from wideframe.operators.curves import curve_features as curves
    return curves(pooled_current(spark, base), FEATURES)


def tfidf(spark: SparkSession, base: str) -> DataFrame:
    """TF-IDF weights of every document's terms."""
    from wideframe.operators.text import tfidf as weights
    from wideframe.sources.tables import read_table
    return weights(read_table(spark, base, "documents").select("doc_id", "text"))


# Reference SQL (DuckDB) stating what the exact feature jobs return.

_POOL = _q.pooled()

FILL_NULL_FEATURES_SQL = (f"SELECT id_code, feature, is_train, coalesce(value, 0.0) AS value "
                          f"FROM ({_q.unpivot(_POOL, ['id_code', 'is_train'], FEATURES)})")

IMPUTE_FROM_KEY_SQL = f"""
WITH p AS ({_q.pooled(['var_68', 'var_43', 'var_59'])}),
k AS (SELECT var_43, var_59, min(var_68) AS v FROM p WHERE var_68 IS NOT NULL AND var_43 IS NOT NULL
      AND var_59 IS NOT NULL GROUP BY var_43, var_59 HAVING count(DISTINCT var_68) = 1)
SELECT id_code, coalesce(p.var_68, k.v) AS var_68, (p.var_68 IS NULL AND k.v IS NOT NULL) AS imputed
FROM p LEFT JOIN k ON p.var_43 = k.var_43 AND p.var_59 = k.var_59"""

STANDARD_SCALE_SQL = f"""
WITH l AS ({_q.unpivot(_POOL, ['id_code', 'is_train'], FEATURES)}),
s AS (SELECT feature, avg(value) AS mu, stddev_pop(value) AS sd FROM l GROUP BY feature)
SELECT id_code, l.feature, is_train,
       CASE WHEN value IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (value - mu) / sd / 3 END AS value
FROM l JOIN s USING (feature)"""

_LIST = "list_filter([" + ", ".join(FEATURES) + "], lambda x: x IS NOT NULL)"
ROW_STATS_SQL = f"""
SELECT id_code, coalesce(list_sum(v), 0.0) AS sum_col, list_min(v) AS min_col, list_max(v) AS max_col,
       list_aggregate(v, 'stddev_samp') AS std_col, list_aggregate(v, 'var_samp') AS var_col,
       list_avg(v) AS mean_col, list_aggregate(v, 'median') AS median_col,
       abs(list_max(v) - list_min(v)) AS spread_col
FROM (SELECT id_code, {_LIST} AS v FROM ({_POOL}))"""

EQUAL_WIDTH_BINS_SQL = f"""
WITH l AS ({_q.unpivot(_POOL, ['id_code'], FEATURES, 'column_name')}),
r AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM l GROUP BY column_name)
SELECT id_code, l.column_name, CASE WHEN value IS NULL THEN NULL WHEN lo = hi THEN 0 ELSE
  CAST(len(list_filter(range(1, 50), lambda i: lo + i * (hi - lo) / 50 < value)) AS INTEGER) END AS bin
FROM l JOIN r USING (column_name)"""

QUANTILE_BINS_SQL = f"""
WITH l AS ({_q.unpivot(_POOL, ['id_code'], FEATURES, 'column_name')}),
e AS (SELECT column_name, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q
      FROM l GROUP BY column_name)
SELECT id_code, l.column_name, CASE WHEN value IS NULL THEN NULL ELSE
  CAST(len(list_filter(q, lambda x: x < value)) AS INTEGER) END AS bin FROM l JOIN e USING (column_name)"""

_CH = ", ".join(feat.CHOSEN)
_PAIRS = [(a, b) for i, a in enumerate(feat.CHOSEN) for b in feat.CHOSEN[i + 1:]]
PAIRWISE_PRODUCTS_SQL = (
    f"SELECT id_code, unnest([{', '.join(repr(a) for a, _ in _PAIRS)}]) AS col_a, "
    f"unnest([{', '.join(repr(b) for _, b in _PAIRS)}]) AS col_b, "
    f"unnest([{', '.join(f'{a} * {b}' for a, b in _PAIRS)}]) AS product FROM ({_q.pooled(feat.CHOSEN)})")

_OPAIRS = [(a, b) for a in feat.CHOSEN for b in feat.CHOSEN if a != b]
PAIRWISE_SUM_DIFF_SQL = (
    f"SELECT id_code, unnest([{', '.join(repr(a) for a, _ in _OPAIRS)}]) AS col_a, "
    f"unnest([{', '.join(repr(b) for _, b in _OPAIRS)}]) AS col_b, "
    f"unnest([{', '.join(f'{a} - {b}' for a, b in _OPAIRS)}]) AS diff, "
    f"unnest([{', '.join(f'{a} + {b}' for a, b in _OPAIRS)}]) AS total FROM ({_q.pooled(feat.CHOSEN)})")

SORTED_ROW_PROFILE_SQL = (
    f"SELECT id_code, CAST(generate_subscripts(v, 1) - 1 AS INTEGER) AS position, unnest(v) AS value "
    f"FROM (SELECT id_code, list_sort({_LIST}) AS v FROM ({_POOL}))")

_GA = []
for _c in AGG_MAPPING:
    _GA += [f"min({_c}) AS {_c}_var_68_min", f"max({_c}) AS {_c}_var_68_max",
            f"quantile_cont({_c}, 0.5) AS {_c}_var_68_median", f"avg({_c}) AS {_c}_var_68_mean",
            f"var_samp({_c}) AS {_c}_var_68_var", f"stddev_samp({_c}) AS {_c}_var_68_std"]
GROUP_AGG_DICT_SQL = (f"SELECT var_68, {', '.join(_GA)} FROM ({_q.pooled(['var_68', *AGG_MAPPING])}) "
                      f"WHERE var_68 IS NOT NULL GROUP BY var_68")

TFIDF_SQL = r"""
WITH d AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM documents),
n AS (SELECT count(*) AS n FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM d GROUP BY doc_id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT doc_id, term, tf * (ln((1 + n) / (1 + df)) + 1) AS raw FROM tf JOIN df USING (term), n)
SELECT doc_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight FROM w"""
