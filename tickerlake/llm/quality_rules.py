"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering: one rule after the other is grown, a conjunction of
thresholds that separates the bad examples still uncovered from the good ones,
then pruned on examples held back for that. The list becomes one Spark
conditional expression, which judges any number of documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.store import saved
from tickerlake.llm.text_stats import STATS, labelled_sample, stat_rates, with_text_stats
from tickerlake.sources.tables import read_table

#: Labelled documents that the rules are learned from, at most: those with the smallest hash of their id.
SAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class Condition:
    """A statistic above or not above a threshold."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        over = values[self.feature] > self.threshold
        return over if self.above else ~over

    def column(self, features: dict[str, Column]) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covered(rule: Rule, values: dict[str, np.ndarray], rows: int) -> np.ndarray:
    return np.logical_and.reduce([np.ones(rows, bool), *(c.holds(values) for c in rule)])


def learn_rules(
    values: dict[str, np.ndarray],
    bad: np.ndarray,
    max_rules: int = 12,
    max_conditions: int = 4,
    precision: float = 0.8,
    least: int = 5,
) -> list[Rule]:
    """An ordered list of rules for bad examples; empty if the examples are too few or all alike.

    A third of the examples prunes. A rule stays if at least ``least`` of the
    pruning and growing examples it covers are bad, with a share of
    ``precision`` or more in both parts.
    """
    prune = np.arange(len(bad)) % 3 == 2
    open_ = np.ones(len(bad), bool)
    cuts = {name: np.unique(np.quantile(v, np.linspace(0, 1, 65))) for name, v in values.items()} if len(bad) else {}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule = _grow(values, bad, open_ & ~prune, cuts, max_conditions)
        if rule:
            rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=lambda r: _worth(r, values, bad, open_ & prune))
        hit = covered(rule, values, len(bad)) & open_
        sure = all((bad & hit & part).sum() >= precision * max(1, (hit & part).sum()) for part in (prune, ~prune))
        if not rule or not sure or (bad & hit).sum() < least:
            return rules
        rules.append(rule)
        open_ &= ~hit
    return rules


def _grow(values, bad, rows, cuts, max_conditions) -> Rule:
    """Add the condition of the highest information gain until no good example is covered."""
    rule: Rule = ()
    while len(rule) < max_conditions and (rows & ~bad).any() and (rows & bad).any():
        p, n = (rows & bad).sum(), (rows & ~bad).sum()
        best, found = 0.0, None
        for name, edges in cuts.items():
            v_bad, v_good = np.sort(values[name][rows & bad]), np.sort(values[name][rows & ~bad])
            for above in (True, False):
                b, g = (np.searchsorted(v, edges, "right") for v in (v_bad, v_good))
                b, g = (p - b, n - g) if above else (b, g)
                share = np.log2(np.maximum(b, 1e-9) / np.maximum(b + g, 1)) - np.log2(p / (p + n))
                gain = np.where(b > 0, b * share, 0.0)
                if gain.max() > best:
                    best, found = gain.max(), Condition(name, above, float(edges[gain.argmax()]))
        if found is None:
            break
        rule += (found,)
        rows = rows & found.holds(values)
    return rule


def _worth(rule, values, bad, rows) -> float:
    hit = covered(rule, values, len(bad)) & rows
    return ((hit & bad).sum() - (hit & ~bad).sum()) / max(1, hit.sum())


def rules_column(rules: list[Rule], features: dict[str, Column]) -> Column:
    """The number of the first rule that a row meets, from 1, or null."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for condition in rule:
            met = met & condition.column(features)
        found = F.when(met, F.lit(number)).otherwise(found)
    return found


def judge_documents(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every document in ``record``, its counts, ``base_failed``, ``rule`` and ``kept``.

    Documents under 50 words or with over half of their words in repeated
    three-word windows fail. For the others the learned list decides: a
    document is rejected by the first ``rule`` it meets. ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad); others are ignored. Without
    usable labels only the base rules reject. Null texts count as empty. Rows
    with repeated ids are judged one by one.
    """
    packed = docs.select(F.struct(*keep).alias("record"), F.col("doc_id").alias("id"), "text")
    stats = saved(with_text_stats(packed, "text", ["record", "id"]), "text-stats")
    sample = labelled_sample(stats, labels, SAMPLE_ROWS)
    rules = learn_rules(stat_rates(sample.__getitem__), sample["quality"] == 0)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = stats.withColumns({"base_failed": failed, "rule": rules_column(rules, stat_rates(F.col))})
    return judged.drop("id").withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document, by rules learned from the labels beside them."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    judged = judge_documents(docs, labels, ["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(F.col("record.doc_id").alias("doc_id"), *counts)
