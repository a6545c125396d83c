"""A quality classifier that can be read: an additive model with pairwise interactions.

Boosting goes round the features. Each turn fits a shallow tree to one feature
alone and adds it to that feature's lookup table; then pairs of features get
tables of their own for what the single ones leave over. A score is the sum of
one entry of each table, whatever the number of boosting rounds.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.store import saved
from tickerlake.llm.text_stats import STATS, labelled_sample, stat_rates, with_text_stats
from tickerlake.sources.tables import read_table

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 20_000
THRESHOLD = 0.3


def _split(gradient: np.ndarray, hessian: np.ndarray, penalty: float) -> tuple[float, int]:
    """The best cut of a row of bins in two: its gain and the first bin of the right side."""
    g, h = np.cumsum(gradient)[:-1], np.cumsum(hessian)[:-1]
    total_g, total_h = gradient.sum(), hessian.sum()
    gain = g**2 / (h + penalty) + (total_g - g) ** 2 / (total_h - h + penalty) - total_g**2 / (total_h + penalty)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(gradient: np.ndarray, hessian: np.ndarray, depth: int, penalty: float) -> np.ndarray:
    """Newton steps of a tree of ``depth`` over a row of bins, one value for each bin."""
    gain, at = _split(gradient, hessian, penalty) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(gradient), -gradient.sum() / (hessian.sum() + penalty))
    return np.concatenate(
        [_tree(gradient[:at], hessian[:at], depth - 1, penalty), _tree(gradient[at:], hessian[at:], depth - 1, penalty)]
    )


def _tree2(gradient: np.ndarray, hessian: np.ndarray, penalty: float) -> np.ndarray:
    """Newton steps of a tree over a table of bins that cuts the rows, then each part's columns."""
    _, at = _split(gradient.sum(1), hessian.sum(1), penalty)
    parts = [(gradient[:at], hessian[:at]), (gradient[at:], hessian[at:])]
    return np.concatenate([np.tile(_tree(g.sum(0), h.sum(0), 1, penalty), (len(g), 1)) for g, h in parts])


@dataclass
class AdditiveModel:
    """Bin edges and tables of log-odds; without training data every score is ``0.5``."""

    edges: dict[str, np.ndarray] = field(default_factory=dict)
    intercept: float = 0.0
    tables: dict[str, np.ndarray] = field(default_factory=dict)
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)
    coarse: int = 4

    def bins(self, values: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        return {name: np.searchsorted(edges, values[name], "left") for name, edges in self.edges.items()}

    def score(self, values: dict[str, np.ndarray]) -> np.ndarray:
        """Probabilities of the label 1."""
        rows, bins = len(next(iter(values.values()))), self.bins(values)
        total = np.full(rows, self.intercept)
        for name, table in self.tables.items():
            total += table[bins[name]]
        for (a, b), table in self.pairs.items():
            total += table[bins[a] // self.coarse, bins[b] // self.coarse]
        return 1 / (1 + np.exp(-total))


def fit(
    values: dict[str, np.ndarray], label: np.ndarray, rounds: int = 150, rate: float = 0.1, pairs: int = 6, penalty: float = 5.0
) -> AdditiveModel:
    """Fit by Newton boosting of the log-loss; labels of one kind only give a constant score near that label."""
    model = AdditiveModel()
    if not len(label):
        return model
    share = (label.sum() + 0.5) / (len(label) + 1)
    model.intercept = float(np.log(share / (1 - share)))
    model.edges = {name: np.unique(np.quantile(v, np.linspace(0, 1, 33)[1:-1])) for name, v in values.items()}
    bins, total = model.bins(values), np.full(len(label), model.intercept)
    widths = {name: len(edges) + 1 for name, edges in model.edges.items()}
    model.tables = {name: np.zeros(n) for name, n in widths.items()}

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return p - label, p * (1 - p)

    for _ in range(rounds):
        for name, table in model.tables.items():
            g, h = (np.bincount(bins[name], x, widths[name]) for x in slopes())
            step = rate * _tree(g, h, 2, penalty)
            table += step
            total += step[bins[name]]
    cells, shapes = {}, {}
    for a, b in combinations(model.tables, 2):
        shapes[a, b] = tuple((widths[x] - 1) // model.coarse + 1 for x in (a, b))
        cells[a, b] = bins[a] // model.coarse * shapes[a, b][1] + bins[b] // model.coarse

    def table_of(pair: tuple[str, str]) -> list[np.ndarray]:
        n = shapes[pair][0] * shapes[pair][1]
        return [np.bincount(cells[pair], x, n).reshape(shapes[pair]) for x in slopes()]

    left = {pair: float((g**2 / (h + penalty)).sum()) for pair in cells for g, h in [table_of(pair)]}
    chosen = sorted(left, key=left.get, reverse=True)[:pairs]
    model.pairs = {pair: np.zeros(shapes[pair]) for pair in chosen}
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            step = rate * _tree2(*table_of(pair), penalty)
            table += step
            total += step.ravel()[cells[pair]]
    return model


def score_documents(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """``record`` (columns ``keep``), ``held_out``, ``score`` and ``predicted`` of every document.

    The model learns from labelled documents whose id, as text, has a CRC-32
    that 5 does not divide; the others are held out to measure it. Only counts
    of the text are inputs. Null texts count as empty and get a score too.
    Labels other than 0 and 1 are ignored; without any, all scores are 0.5.
    """
    packed = docs.select(F.struct(*keep).alias("record"), F.col("doc_id").alias("id"), "text")
    stats = saved(with_text_stats(packed, "text", ["record", "id"]), "text-stats")
    held_out = F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    sample = labelled_sample(stats.where(~held_out), labels, SAMPLE_ROWS)
    model = fit(stat_rates(sample.__getitem__), sample["quality"])

    @F.pandas_udf("double")
    def score(*counts: pd.Series) -> pd.Series:
        named = {name: column.to_numpy(dtype=float) for name, column in zip(STATS, counts, strict=True)}
        return pd.Series(model.score(stat_rates(named.__getitem__)))

    scored = stats.select("record", held_out.alias("held_out"), score(*STATS).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels beside them."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    scored = score_documents(docs, labels, ["doc_id"])
    return scored.select(F.col("record.doc_id").alias("doc_id"), "held_out", "score", "predicted")
