"""wideframe: feature engineering and model validation for wide numeric tables on Spark.

The library works on DataFrames throughout.  ``sources`` reads and lands raw
tables, ``functions`` holds reusable column expressions and order-statistic
helpers, ``operators`` implements the feature, profiling, metric, model and
explanation operators, ``plans`` composes them into jobs over a folder of
tables, and ``streaming`` holds the Structured Streaming landing jobs.
"""

__all__ = ["session"]
