"""Quality rules on documents: measured once, judged by any number of policies.

Every rule is evaluated once for each document.  The ledger keeps what was
measured and one bit for each rule that failed.  A policy is a version name
and the rules it enforces; applying it, or asking what a rule alone costs, is
bit arithmetic on the ledger and never reads a text again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words, and characters that count as symbols.
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Rules by name: the condition, on measurements, under which a document fails.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
    "few_letters": "2 * n_letters < word_chars",
}

#: Policies by version: the rules that each enforces.
POLICIES = {
    "basic": ("few_words", "repeated_words"),
    "full": tuple(RULES),
}


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column, width: int) -> Column:
    """Words inside runs of ``width`` words that occur twice or more in the text."""

    def covered(runs: Column) -> Column:
        """Runs are hashes by place: equal neighbours in the order of hashes are repeats."""
        def repeats(ordered: Column) -> Column:
            def place(run: Column, k: Column) -> Column:
                same = (F.get(ordered, k - 1)["h"] == run["h"]) | (F.get(ordered, k + 1)["h"] == run["h"])
                return F.when(same, run["at"])
            return F.array_sort(F.filter(F.transform(ordered, place), lambda p: p.isNotNull()))

        places = _let(F.sort_array(F.transform(runs, lambda h, k: F.struct(h.alias("h"), k.alias("at")))), repeats)
        return F.aggregate(
            places, F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n")),
            lambda had, at: F.struct(at.alias("last"), (had["n"] + F.least(F.lit(width), at - had["last"])).alias("n")),
            lambda had: had["n"])

    def runs(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - width),
                           lambda k: F.xxhash64(*(F.get(h, k + i) for i in range(width))))

    def count(h: Column) -> Column:
        return F.when(F.size(h) <= width, F.lit(0)).otherwise(
            _let(runs(h), lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered(r))))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), count)


def measure(docs: DataFrame, width: int = 8) -> DataFrame:
    """Measurements of each text, added to the columns of ``docs`` (columns of the same names are replaced).

    ``n_words``; ``word_chars``, code points in words; ``n_letters``;
    ``n_symbols``; ``n_lines``, lines with a word; ``n_dup_lines``, those equal
    to an earlier one; ``n_repeat_words``, words inside runs of ``width`` words
    found twice or more.  A null text has zero of each.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda l: F.length(F.translate(l, SPACE, "")) > 0)
    packed = F.translate(text, SPACE, "")
    measured = F.struct(
        _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeat_words(w, width).alias("repeat"))).alias("words"),
        _let(lines, lambda l: F.struct(F.size(l).alias("n"), F.size(F.array_distinct(l)).alias("own"))).alias("lines"),
        F.length(packed).alias("chars"), F.length(F.translate(packed, SYMBOLS, "")).alias("plain"),
        F.length(F.regexp_replace(packed, r"\P{L}+", "")).alias("letters"))
    m = _let(measured, lambda x: F.struct(
        x["words"]["n"].alias("n_words"), x["chars"].alias("word_chars"), x["letters"].alias("n_letters"),
        (x["chars"] - x["plain"]).alias("n_symbols"), x["lines"]["n"].alias("n_lines"),
        (x["lines"]["n"] - x["lines"]["own"]).alias("n_dup_lines"), x["words"]["repeat"].alias("n_repeat_words")))
    names = ["n_words", "word_chars", "n_letters", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    return docs.withColumn("measured", m).withColumns({n: F.col(f"measured.{n}").cast("long") for n in names}).drop("measured")


def ledger(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """:func:`measure`, and ``failed``: bit k is set if the document fails rule k."""
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
            for k, condition in enumerate(rules.values())]
    return measure(docs).withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits))


def mask(enforced: tuple[str, ...], rules: dict[str, str] = RULES) -> int:
    """The bits of the rules of a policy."""
    return sum(1 << list(rules).index(name) for name in enforced)


def passes(enforced: tuple[str, ...], rules: dict[str, str] = RULES) -> Column:
    """Whether a row of the ledger breaks none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(enforced, rules)).cast("long")) == 0


def ablation(entries: DataFrame, policies: dict[str, tuple[str, ...]] = POLICIES,
             rules: dict[str, str] = RULES) -> DataFrame:
    """For each policy and rule of it: documents that fail the rule, and that fail it alone.

    The latter are the documents that come back if the rule is dropped.  The
    ledger is first counted by its bits, of which there are few patterns.
    """
    asked = F.array(*(F.struct(F.lit(v).alias("policy"), F.lit(r).alias("rule"), F.lit(mask((r,), rules)).cast("long").alias("bit"),
                               F.lit(mask(own, rules)).cast("long").alias("mask")) for v, own in policies.items() for r in own))
    patterns = entries.groupBy("failed").agg(F.count("*").alias("n"))
    return (patterns.select("failed", "n", F.inline(asked))
            .groupBy("policy", "rule")
            .agg(F.sum(F.when(F.expr("failed & bit = bit"), F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.expr("failed & mask = bit"), F.col("n")).otherwise(0)).alias("n_failed_alone")))
