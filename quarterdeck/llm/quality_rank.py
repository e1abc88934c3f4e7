"""Quality scores learned from preferences (Bradley-Terry).

A document labelled good wins every comparison with one labelled bad. Each labelled document is
compared with several of the other kind. A linear score is fitted by logistic loss on the
difference of the two documents' features. The score's quantile at the share of bad documents
becomes the threshold.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.arrays import text_blocks
from quarterdeck.llm.documents import map_texts
from quarterdeck.llm.word_stats import TextStats, earlier_equal

THRESHOLD = 0.3  # scores from here on count as good
COMPARISONS = 5  # of each labelled document, at least
PART_DOCUMENTS = 20_000  # labelled documents that are compared with each other in one task


class Ranking(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float


def text_features(stats: TextStats) -> np.ndarray:
    """Shares that tell prose from debris, for each text, and their square roots."""
    data = stats.data
    words = np.maximum(stats.n_words, 1)
    chars = np.maximum(np.diff(stats.offsets), 1)
    in_row = lambda flags: np.bincount(stats.word_row, flags, stats.rows)
    is_next = np.r_[False, (stats.hashes[1:] == stats.hashes[:-1]) & (stats.word_row[1:] == stats.word_row[:-1])] if len(stats.hashes) else stats.hashes
    lone = stats.ends - stats.starts == 1
    shares = np.stack([
        np.minimum(stats.per_row(stats.symbols()) / words, 1),
        stats.per_row((data >= 0x41) & (data <= 0x5A)) / chars,
        stats.per_row((data >= 0x30) & (data <= 0x39)) / chars,
        np.minimum(stats.per_row((data == 0x21) | (data == 0x3F)) / words, 1),
        np.minimum(stats.per_row((data == 0x2C) | (data == 0x2E)) / words, 1),
        in_row(stats.repeated_words()) / words,
        in_row(is_next) / words,
        in_row(earlier_equal(stats.hashes, stats.word_row)[0]) / words,
        in_row(lone & (data[stats.starts] < 0x41)) / words,
        np.bincount(stats.line_row, stats.repeated_lines(), stats.rows) / np.maximum(np.bincount(stats.line_row, minlength=stats.rows), 1),
        np.minimum(chars / words, 40) / 40,
        np.minimum(np.log1p(stats.n_words), 12) / 12,
    ], axis=1)
    return np.concatenate([shares, np.sqrt(shares)], axis=1)


def _features(texts) -> np.ndarray:
    return np.concatenate([text_features(TextStats(data, offsets)) for _, data, offsets in text_blocks(texts)])


def _gaps(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Feature differences of compared documents; every row takes part if there are both kinds."""
    better, worse = features[good], features[~good]
    if not len(better) or not len(worse):
        return features[:0]
    random, most = np.random.default_rng(7), max(len(better), len(worse))
    pick = lambda rows: rows[np.concatenate([random.permutation(most) for _ in range(COMPARISONS)]) % len(rows)]
    return pick(better) - pick(worse)


def _add_up(rows: DataFrame, compute: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the vectors that ``compute(features, good)`` returns for the partitions."""
    def run(parts):
        parts = [p for p in parts if len(p)]
        if parts:
            features = np.stack([x for p in parts for x in p["features"]])
            yield pd.DataFrame({"sums": [compute(features, np.concatenate([p["good"] for p in parts]).astype(bool)).tolist()]})

    return np.sum([r["sums"] for r in rows.select("features", "good").mapInPandas(run, "sums array<double>").collect()], axis=0)


def fit_ranking(rows: DataFrame, bad_share: float, penalty: float = 1e-3) -> Ranking:
    """Newton steps on the logistic loss of feature differences between good and bad rows."""
    sums = _add_up(rows, lambda features, _: np.concatenate([[len(features)], features.sum(0), (features ** 2).sum(0)]))
    mean, squares = np.split(sums[1:] / sums[0], 2)
    spread = np.sqrt(np.maximum(squares - mean ** 2, 0)) + 1e-6
    width = len(mean)
    weights = np.zeros(width)
    for _ in range(12):
        def slopes(features, good, weights=weights):
            gap = _gaps(features, good) / spread
            lose = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
            return np.concatenate([[len(gap)], gap.T @ lose, ((gap * (lose * (1 - lose))[:, None]).T @ gap).ravel()])

        sums = _add_up(rows, slopes)
        pairs = max(sums[0], 1)
        slope = sums[1:width + 1] / pairs - penalty * weights
        step = np.linalg.solve(sums[width + 1:].reshape(width, width) / pairs + penalty * np.eye(width), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    terms = [(F.col("features")[i] - float(mean[i])) * float(weights[i] / spread[i]) for i in range(width)]
    threshold = rows.select(sum(terms[1:], terms[0]).alias("raw")).approxQuantile("raw", [bad_share], 1e-4)[0]
    return Ranking(mean, spread, weights, threshold)


def learn_ranking(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  quality_column: str = "quality") -> Ranking:
    """Learn from all labelled documents. Only their features, not their texts, are shuffled."""
    marked = labels.select(labels[id_column].alias("id"), (labels[quality_column] == 1).alias("good")).dropna().dropDuplicates(["id"])
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    found = map_texts(texts, ["id"], "text", "features array<double>", lambda: lambda texts: [_features(texts).tolist()])
    counts = {r["good"]: r["count"] for r in marked.groupBy("good").count().collect()}
    if len(counts) < 2:
        return Ranking(np.zeros(24), np.ones(24), np.zeros(24), 1.0 if False in counts else -1.0)
    # Each part should hold some documents of the rarer kind.
    parts = max(1, min(sum(counts.values()) // PART_DOCUMENTS, min(counts.values()) // 50))
    rows = found.join(marked.hint("merge"), "id").repartition(parts, "id").sortWithinPartitions("id").persist()
    try:
        bad = rows.agg(F.avg((~F.col("good")).cast("double"))).first()[0]
        return Ranking(np.zeros(24), np.ones(24), np.zeros(24), -1.0) if bad is None else fit_ranking(rows, bad)
    finally:
        rows.unpersist()


def score_quality(docs: DataFrame, ranking: Ranking, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``score`` (0 to 1, higher is better) for every row; null and empty
    texts are scored as texts without words."""
    shift = np.log(THRESHOLD / (1 - THRESHOLD))

    def score(texts):
        raw = (_features(texts) - ranking.mean) / ranking.spread @ ranking.weights - ranking.threshold
        return [1 / (1 + np.exp(-np.clip(raw + shift, -30, 30)))]

    return map_texts(docs, [id_column], text_column, "score double", lambda: score)
