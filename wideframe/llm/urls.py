"""Judging URLs by rules, and by two character language models where no rule fits.

URLs that rules allow or block are the examples.  A variable-order Markov
model is fitted to each side; a URL without a rule is judged by the difference
of its log-likelihoods, divided by its length, against a threshold that is
calibrated on examples kept out of the fit.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Longest n-gram, how strongly a longer context leans on the next shorter one,
#: and n-grams kept of each length: the models have a fixed size.
ORDER, LEAN, MAX_GRAMS = 5, 2.0, 100_000


def parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty for a null URL or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substr({}, instr({}, '://') + 3)".format(*["url"] * 2))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and start of path, like ``org/fr/``) that fits ``host`` and ``path``, else null."""

    def fits(rule: str) -> Column:
        host, path = rule[:rule.index("/")], rule[rule.index("/"):]
        return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)

    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in sorted(rules, key=len, reverse=True)), F.lit(None).cast("string"))


class UrlModel:
    """Log-likelihood ratio of allowed against blocked URLs for each character, from n-gram counts of both."""

    def __init__(self, grams: dict[str, tuple[int, int]]):
        self.grams = {g: np.array(n, dtype=float) for g, n in grams.items()}
        self.after: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(2))
        for g, n in self.grams.items():
            self.after[g[:-1]] += n
        self.after, self._memo = dict(self.after), {}

    def _chance(self, gram: str) -> np.ndarray:
        """Probability of the last character after the others, in each model."""
        if (known := self._memo.get(gram)) is None:
            shorter = self._chance(gram[1:]) if len(gram) > 1 else np.full(2, 1 / 256)
            had = self.after.get(gram[:-1])
            known = shorter if had is None else (self.grams.get(gram, 0.0) + LEAN * shorter) / (had + LEAN)
            if len(self._memo) < 500_000:
                self._memo[gram] = known
        return known

    def score(self, url: str | None) -> float:
        text = "^" * (ORDER - 1) + (url or "").lower() + "$"
        logs = np.log([self._chance(text[i - ORDER + 1:i + 1]) for i in range(ORDER - 1, len(text))])
        return float((logs[:, 0] - logs[:, 1]).mean())


def _fit(examples: DataFrame) -> UrlModel:
    """Count the n-grams of all examples (``url``, ``verdict``); the most frequent of each length make the model."""

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own: dict[str, list[int]] = defaultdict(lambda: [0, 0])
            for url, verdict in zip(batch["url"], batch["verdict"]):
                text = "^" * (ORDER - 1) + url.lower() + "$"
                for g, n in Counter(text[i - k:i + 1] for i in range(ORDER - 1, len(text)) for k in range(ORDER)).items():
                    own[g][verdict == BLOCK] += n
            yield pd.DataFrame([(g, a, b) for g, (a, b) in own.items()], columns=["gram", "allowed", "blocked"])

    counts = (examples.select("url", "verdict").mapInPandas(grams, "gram string, allowed long, blocked long")
              .groupBy("gram").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")).persist())
    rows = [r for n in range(1, ORDER + 1) for r in counts.where(F.char_length("gram") == n)
            .orderBy(F.desc(F.col("allowed") + F.col("blocked")), "gram").limit(MAX_GRAMS).collect()]
    counts.unpersist()
    return UrlModel({r["gram"]: (r["allowed"], r["blocked"]) for r in rows})


def _threshold(scored: DataFrame) -> float:
    """The score that splits the examples with the smallest sum of both sides' error rates; 0 if a side is empty."""
    rows = scored.groupBy(F.round(F.least(F.lit(20), F.greatest(F.lit(-20), "score")), 2).alias("at")).agg(
        F.count_if(F.col("verdict") == ALLOW), F.count_if(F.col("verdict") == BLOCK)).orderBy("at").collect()  # 4,001 at most
    at, allowed, blocked = np.array(rows, dtype=float).reshape(-1, 3).T
    if not allowed.sum() or not blocked.sum():
        return 0.0
    wrong = (np.cumsum(allowed) - allowed) / allowed.sum() + 1 - (np.cumsum(blocked) - blocked) / blocked.sum()
    best = np.flatnonzero(wrong == wrong.min())
    return float((at[best[0]] + at[best[0] - 1]) / 2 if best[0] else at[0])


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (``allow`` or ``block``) for each ``url``.

    ``rules`` maps a host and the start of a path to a verdict; the longest
    rule that fits wins.  A null URL is judged like an empty one.  Columns of
    these names are replaced, other columns stay, repeated rows are judged alike.
    """
    host, path = parts(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path}).withColumn("rule", longest_rule(rules))
    by_rule = reduce(lambda had, r: had.when(F.col("rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit("")))
    examples = pages.where("rule is not null").select("url", by_rule.alias("verdict"))
    kept_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0

    def scores(model: UrlModel):
        shared = pages.sparkSession.sparkContext.broadcast(model)  # its size is fixed by MAX_GRAMS

        @F.pandas_udf("double")
        def score(urls: pd.Series) -> pd.Series:
            return pd.Series([shared.value.score(u) for u in urls], dtype=float)

        return score("url")

    model = scores(_fit(examples.where(~kept_out)))
    threshold = _threshold(examples.where(kept_out).withColumn("score", model))
    return pages.withColumn("score", model).withColumn("verdict", F.coalesce(
        by_rule, F.when(F.col("score") >= threshold, ALLOW).otherwise(BLOCK)))
