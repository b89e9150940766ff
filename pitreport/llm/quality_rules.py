"""Document filter rules with cutoffs that rarely reject good documents.

Each rule rejects documents whose measure exceeds a cutoff.  Cutoffs are set
per stratum (language) on documents labelled good: a cutoff may be used only
if an exact binomial test shows that it rejects at most the allowed share of
them.  Cutoffs are tested from the mildest on and testing stops at the first
failure, so a rule needs no correction for its many cutoffs; across rules
and strata the error level is divided by their number.  With probability
``1 - error``, every stratum loses at most ``risk`` of its good documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitreport.llm.storage import stored

BLANKS = r"[\x20\x09-\x0D]+"
#: Per rule: its measure and the cutoffs to test.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", [3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1]),
    "repeats": ("try_divide(n_repeat_words, n_words)", [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1]),
    "lines": ("try_divide(n_dup_lines, n_words)", [0.2, 0.1, 0.05, 0.03, 0.02, 0.01]),
    "long_words": ("try_divide(word_chars, n_words)", [40.0, 30.0, 20.0, 15.0, 12.0, 10.0]),
}


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the counts of ``measures``, ``base_failed``, ``kept`` and ``stratum``.

    Documents under 50 words, or with over half their words in repeated
    three-word runs, fail the base rules.  Null texts have no words and fail.
    Rows without a stratum form one of their own; a stratum with too few
    labels for any cutoff loses nothing beyond the base rules.
    """
    rows = stored(measures(docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), "text")), "measures")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    chosen = cutoffs(rows.where("not base_failed"), labels, risk, error)
    limits = chosen.groupBy(F.col("stratum").alias("of")).pivot("rule", list(RULES)).agg(F.min("cutoff"))
    rejected = F.lit(False)
    for rule, (measure, _) in RULES.items():
        rejected = rejected | F.coalesce(F.expr(measure) > F.col(rule), F.lit(False))
    joined = rows.join(limits, F.col("stratum").eqNullSafe(F.col("of")), "left")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return joined.select("doc_id", *counts, "base_failed", F.when(F.col("base_failed"), False).otherwise(~rejected).alias("kept"), "stratum")


def measures(docs: DataFrame) -> DataFrame:
    """``docs`` with, in place of ``text``: its words, characters in words, symbols, repeated lines and words in repeated three-word runs."""
    text = F.coalesce("text", F.lit(""))
    others = [c for c in docs.columns if c != "text"]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        *others,
        F.array_remove(F.split(text, BLANKS), "").alias("words"),
        F.length(F.regexp_replace(text, BLANKS, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    n, words = F.size("words"), F.col("words")
    run = F.transform(F.slice("words", 1, F.greatest(n - 2, F.lit(0))), lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at")))
    counted = split.select(
        *others, "word_chars", "n_symbols", n.cast("long").alias("n_words"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), F.sort_array(run).alias("runs")
    )
    runs = F.col("runs")
    again = F.filter(runs, lambda r, i: r["run"].eqNullSafe(F.get(runs, i - 1)["run"]) | r["run"].eqNullSafe(F.get(runs, i + 1)["run"]))
    placed = counted.withColumn("at", F.sort_array(F.transform(again, lambda r: r["at"]))).drop("runs")
    at = F.col("at")
    covered = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(x - F.get(at, i - 1), F.lit(3))))
    return placed.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x)).drop("at")


def cutoffs(rows: DataFrame, labels: DataFrame, risk: float, error: float) -> DataFrame:
    """The strictest safe cutoff per ``stratum`` and ``rule``, where there is one."""
    good = rows.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.expr(measure).alias("measure"), F.array(*map(F.lit, grid)).alias("grid")) for rule, (measure, grid) in RULES.items()))
    tests = (
        good.select("stratum", F.explode(rules).alias("r"))
        .select("stratum", "r.rule", "r.measure", F.explode("r.grid").alias("cutoff"))
        .groupBy("stratum", "rule", "cutoff")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("measure") > F.col("cutoff")).alias("k"))
    )
    tests = stored(tests, "cutoff-tests")
    level = error / max(1, tests.select("stratum", "rule").distinct().count())
    safe = binomial_tail(F.col("n"), F.col("k"), risk / len(RULES)) <= level
    milder = Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff"))
    return tests.withColumn("safe", F.min(safe).over(milder)).where("safe").groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, rate), summed term by term in logarithms; 1 where k is above the mean."""
    first = n * F.log1p(F.lit(-rate))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i * (rate / (1 - rate)))
        total = F.greatest(state["total"], term) + F.log1p(F.exp(-F.abs(state["total"] - term)))
        return F.struct(term.alias("term"), total.alias("total"))

    start = F.struct(first.alias("term"), first.alias("total"))
    total = F.aggregate(F.sequence(F.lit(1).cast("long"), k), start, add, lambda state: state["total"])
    return F.when(k > n * rate, F.lit(1.0)).when(k == 0, F.exp(first)).otherwise(F.exp(total))
