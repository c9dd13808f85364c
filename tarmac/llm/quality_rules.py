"""Quality rules learned from labelled text statistics, applied as one ordered conditional expression.

Sequential covering finds one rule after another: a conjunction of thresholds is grown on two thirds of the labelled
rows until it covers almost only bad texts, pruned on the last third, and the
rows it covers are set aside. The rules stay readable, and Spark evaluates them
inside generated code. Statistics and verdicts are DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text import WORD, read_documents, word_array
from tarmac.session import new_run_dir

SYMBOLS = "[#*$%&|<>]"
#: What the learned conditions test: name and expression over the statistics, all independent of text length.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "upper_case": "n_upper / greatest(word_chars, 1)",
    "distinct_words": "n_distinct / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}


def _count(text: Column, characters: str) -> Column:
    """How many characters of a class the text has."""
    return F.length(F.regexp_replace(text, characters.replace("[", "[^", 1) + "+", "")).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Each row's columns but ``text``, with statistics of the whole text in place of columns of the same names.

    Repeated words are the words in three-word windows that the text has more than once. The
    windows' hashes are sorted with their positions, so equal ones are neighbours, and a text of any length takes
    time in proportion to n log n. A missing text has all counts 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    named = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_upper", "n_marks", "n_distinct", "n_repeat_words"]
    held = docs.drop(*named).withColumn("_text", text).withColumn("_words", word_array(text))
    n = F.size("_words")
    windows = F.greatest(n - 2, F.lit(0))
    hashes = F.transform(
        F.arrays_zip(*[F.slice("_words", k, windows).alias(f"w{k}") for k in (1, 2, 3)]), lambda w: F.xxhash64(w["w1"], w["w2"], w["w3"])
    )
    lines = F.filter(F.split("_text", "\n", -1), lambda line: line.rlike(WORD))
    counted = held.withColumns({"_windows": hashes, "_lines": lines}).select(
        *[c for c in held.columns if c not in ("text", "_text", "_words")],
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _count(F.col("_text"), SYMBOLS).alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _count(F.col("_text"), r"[\p{Lu}]").alias("n_upper"),
        _count(F.col("_text"), "[!?]").alias("n_marks"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct"),
        "_windows",
        (F.size(F.array_distinct("_windows")) < F.size("_windows")).alias("_repeats"),
    )
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_ = counted.withColumn("_placed", F.when(F.col("_repeats"), placed))
    size = F.size("_placed")
    neighbours = F.arrays_zip(
        F.col("_placed").alias("own"),
        F.concat(F.array(F.lit(None)), F.slice("_placed", 1, F.greatest(size - 1, F.lit(0)))).alias("before"),
        F.slice("_placed", 2, F.greatest(size - 1, F.lit(0))).alias("after"),
    )
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    repeated = F.transform(F.filter(neighbours, lambda x: same(x["own"], x["before"]) | same(x["own"], x["after"])), lambda x: x["own"]["i"])
    starts = sorted_.withColumn("_starts", F.array_sort(repeated))
    # A window adds the words that the one before it hasn't covered: at most 3.
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n")),
        lambda s: s["n"],
    )
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_windows", "_repeats", "_placed", "_starts")


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.measure]
        return values >= self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value >= self.threshold if self.above else value <= self.threshold


def _candidates(table: dict[str, np.ndarray], rows: np.ndarray, steps: int = 24) -> list[Condition]:
    """Thresholds at the quantiles of each measure over the given rows."""
    return [
        Condition(name, above, float(cut))
        for name, values in table.items()
        for cut in np.unique(np.quantile(values[rows], np.linspace(0, 1, steps)))
        for above in (True, False)
    ]


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, purity: float = 0.97, least: int = 5, most: int = 12) -> list[list[Condition]]:
    """An ordered list of conjunctions that pick out the bad rows.

    A rule enters the list when, after pruning, at least ``purity`` of all rows it
    covers are bad and they are ``least`` or more; the search ends with the first that doesn't.
    """
    left = np.ones(len(bad), bool)
    grows = np.arange(len(bad)) % 3 > 0
    rules: list[list[Condition]] = []

    def worth(covered: np.ndarray) -> float:
        """Share of bad rows among the covered ones, drawn towards 1/2 when they are few."""
        return (covered & bad).sum() / (covered.sum() + 2) + 1 / (covered.sum() + 2)

    while len(rules) < most and (left & bad).sum() >= least:
        rule: list[Condition] = []
        covered = left & grows
        while (covered & ~bad).any() and len(rule) < 4:
            share = max(1e-9, (covered & bad).sum() / max(1, covered.sum()))

            def gain(c: Condition, covered: np.ndarray = covered, share: float = share) -> float:
                """Information gained on the bad rows that stay covered."""
                now = covered & c.holds(table)
                hits = (now & bad).sum()
                return hits * (np.log2(hits / now.sum()) - np.log2(share)) if hits else 0.0

            best = max(_candidates(table, covered & bad) if (covered & bad).any() else [], key=gain, default=None)
            if best is None or gain(best) <= 0:
                break
            rule.append(best)
            covered = covered & best.holds(table)
        while len(rule) > 1:
            whole = np.logical_and.reduce([c.holds(table) for c in rule]) & left & ~grows
            shorter = np.logical_and.reduce([c.holds(table) for c in rule[:-1]]) & left & ~grows
            if worth(shorter) < worth(whole):
                break
            rule.pop()
        if not rule:
            break
        covered = np.logical_and.reduce([c.holds(table) for c in rule]) & left
        if (covered & bad).sum() < least or (covered & bad).sum() < purity * covered.sum():
            break
        rules.append(rule)
        left &= ~covered
    return rules


def fit_rules(statistics: DataFrame, labels: DataFrame, sample: int = 20_000) -> list[list[Condition]]:
    """Rules from at most ``sample`` labelled rows (``quality`` 1 or 0), drawn by a hash of their id.

    Rows too short for the base rule are left out. Without both labels there are no rules.
    """
    labelled = statistics.join(labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id").where(~base_failed())
    rate = min(1.0, 0.95 * sample / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("rules")), F.lit(1_000_000)) < int(rate * 1_000_000))
    rows = drawn.select("doc_id", "quality", *[F.expr(e).alias(m) for m, e in MEASURES.items()]).limit(sample).collect()
    rows.sort(key=lambda r: str(r["doc_id"]))
    bad = np.array([r["quality"] == 0 for r in rows], bool)
    if not bad.any() or bad.all():
        return []
    return learn_rules({m: np.array([r[m] for r in rows], float) for m in MEASURES}, bad)


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rejecting_rule(rules: list[list[Condition]]) -> Column:
    """Number of the first rule that covers the row, from 1; null when none does."""
    verdict = F.lit(None).cast("int")
    for n in range(len(rules), 0, -1):
        whole = F.lit(True)
        for condition in rules[n - 1]:
            whole = whole & condition.column()
        verdict = F.when(whole, n).otherwise(verdict)
    return verdict


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All columns but ``text``, the statistics, ``base_failed``, ``rule`` (the learned rule that rejects it) and ``kept`` of every document.

    Rows that repeat come back repeated, and a missing or empty text fails the base rule.
    Statistics are computed once and stored; learning and judging read the narrow table.
    """
    spark = docs.sparkSession
    stored = new_run_dir(spark, "text-statistics")
    text_statistics(docs).write.parquet(stored)
    statistics = spark.read.parquet(stored)
    rules = fit_rules(statistics, labels)
    return (
        statistics.withColumn("base_failed", base_failed())
        .withColumn("rule", rejecting_rule(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Text statistics and verdict of every document, with the number of the learned rule that rejects it."""
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    return judge_documents(read_documents(spark, input_dir).select("doc_id", "text"), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
