"""Quality rules with line labelling: a linear-chain conditional random field marks each line
as content or boilerplate, and a text's share of content words decides whether it is kept.

The field is fitted on a bounded sample of labelled documents, whose lines take the label of
their document. A strong penalty on the transitions lets a line differ from its neighbours.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.arrays import text_blocks
from quarterdeck.llm.documents import map_texts
from quarterdeck.llm.word_stats import TextStats

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
FIT_DOCUMENTS = 2000  # labelled documents the field is fitted on
CHAIN_LINES = 60  # longer documents are cut into chains of this many lines for fitting
FIT_CHAINS = 4000  # chains of these documents that are used at most


class LineField(NamedTuple):
    weights: np.ndarray  # features x labels (boilerplate, content)
    transitions: np.ndarray  # label x next label


def line_features(stats: TextStats) -> np.ndarray:
    """Bounded features of every line: length, symbols, capitals, repetition and word shape."""
    data = stats.data
    size = np.maximum(stats.line_ends - stats.line_starts, 1)
    words = np.maximum(stats.line_words, 1)
    upper = stats.per_line((data >= 0x41) & (data <= 0x5A))
    letters = np.maximum(stats.per_line(((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A) | (data >= 0x80)), 1)
    at = np.searchsorted(stats.starts, np.r_[stats.line_starts, len(data)])
    repeated = np.r_[0, np.cumsum(stats.repeated_words())]
    lone = (stats.ends - stats.starts == 1) & (data[stats.starts] > 0x7A)
    return np.stack([
        np.ones(len(size)),
        np.minimum(words, 40) / 40,
        np.minimum(stats.per_line(stats.symbols()) / words, 2),
        upper / letters,
        (repeated[at[1:]] - repeated[at[:-1]]) / words,
        stats.repeated_lines().astype(float),
        np.minimum(size / words, 30) / 30,
        np.minimum(stats.per_line(data == 0x21) / words, 1),
        np.minimum(np.r_[0, np.cumsum(lone)][at[1:]] - np.r_[0, np.cumsum(lone)][at[:-1]], words) / words,
        (stats.line_words == 0).astype(float),
    ], axis=1)


def best_labels(scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Viterbi decoding of many sequences at once. ``scores`` has a row of label scores for
    each line, ``offsets`` each sequence's range. On ties the lower label wins."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    running = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), "right")
    best = np.zeros((len(lengths), scores.shape[1]))
    back = np.zeros(scores.shape, np.int8)
    for step, n in enumerate(running):
        rows = order[:n]
        at = offsets[rows] + step
        if step:
            paths = best[rows][:, :, None] + transitions
            back[at] = paths.argmax(1)
            best[rows] = paths.max(1)
        best[rows] += scores[at]
    labels = np.zeros(len(scores), np.int8)
    current = best.argmax(1)
    for step in range(len(running) - 1, -1, -1):
        rows = order[:running[step]]
        at = offsets[rows] + step
        labels[at] = current[rows]
        current[rows] = back[at, current[rows]]
    return labels


def fit_field(features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, rounds: int = 120,
              penalty: float = 1e-3, transition_penalty: float = 0.3) -> LineField:
    """Maximum likelihood by gradient ascent, with forward and backward sums over all sequences."""
    lengths = np.diff(offsets)
    steps, n = int(lengths.max()), len(lengths)
    place = np.arange(steps)[None, :] < lengths[:, None]
    x = np.zeros((n, steps, features.shape[1]))
    x[place] = features
    gold = np.zeros((n, steps), np.int64)
    gold[place] = labels
    one = np.eye(2)[gold] * place[:, :, None]
    pairs = place[:, 1:]
    seen = np.einsum("nta,ntb->ab", one[:, :-1] * pairs[:, :, None], one[:, 1:])
    weights, transitions, total = np.zeros((features.shape[1], 2)), np.zeros((2, 2)), place.sum()
    speed = [np.zeros_like(weights), np.zeros_like(transitions)]
    for _ in range(rounds):
        local = np.exp(np.clip(x @ weights, -30, 30))
        move = np.exp(transitions)
        ahead, behind = np.zeros((n, steps, 2)), np.ones((n, steps, 2))
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
        for t in range(1, steps):
            ahead[:, t] = (ahead[:, t - 1] @ move) * local[:, t]
            ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            behind[:, t] = np.where(pairs[:, t:t + 1], (local[:, t + 1] * behind[:, t + 1]) @ move.T, 1)
            behind[:, t] /= behind[:, t].sum(1, keepdims=True)
        share = ahead * behind
        share = share / share.sum(2, keepdims=True) * place[:, :, None]
        both = ahead[:, :-1, :, None] * move * (local * behind)[:, 1:, None, :]
        both = both / both.sum((2, 3), keepdims=True) * pairs[:, :, None, None]
        steps_up = (np.einsum("ntf,ntl->fl", x, one - share) / total - penalty * weights,
                    (seen - both.sum((0, 1))) / total - transition_penalty * transitions)
        speed = [0.9 * v + g for v, g in zip(speed, steps_up)]
        weights, transitions = weights + speed[0], transitions + speed[1]
    return LineField(weights, transitions)


def learn_line_field(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     quality_column: str = "quality", documents: int = FIT_DOCUMENTS) -> LineField:
    """Fit the field on at most ``documents`` labelled documents and ``FIT_CHAINS`` chains of their
    lines, both chosen by a hash. Without any labelled line every line is content."""
    marked = labels.select(labels[id_column].alias("id"), labels[quality_column].alias("quality")).dropna().dropDuplicates(["id"])
    marked = marked.orderBy(F.xxhash64("id"), "id").limit(documents)
    chosen = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).join(F.broadcast(marked), "id")

    def begin():
        def lines(texts):
            out = []
            for _, data, offsets in text_blocks(texts):
                stats = TextStats(data, offsets)
                rows = line_features(stats)
                bounds = np.searchsorted(stats.line_row, np.arange(stats.rows + 1))
                out += [[rows[i:min(i + CHAIN_LINES, b)].ravel().tolist() for i in range(a, b, CHAIN_LINES)] for a, b in zip(bounds[:-1], bounds[1:])]
            return [pa.array(out, pa.list_(pa.list_(pa.float64())))]
        return lines

    chains = map_texts(chosen, ["id", "quality"], "text", "chains array<array<double>>", begin).select(
        "id", "quality", F.posexplode("chains").alias("chain", "lines"))
    rows = chains.orderBy(F.xxhash64("id", "chain"), "id", "chain").limit(FIT_CHAINS).collect()
    width = 10
    if not rows:
        weights = np.zeros((width, 2))
        weights[0, 1] = 1
        return LineField(weights, np.zeros((2, 2)))
    lines = [np.array(r["lines"]).reshape(-1, width) for r in rows]
    content = np.concatenate([np.full(len(x), r["quality"] == 1) for x, r in zip(lines, rows)])
    return fit_field(np.concatenate(lines), content.astype(np.int64), np.cumsum([0] + [len(x) for x in lines]))


def apply_quality_rules(docs: DataFrame, field: LineField, id_column: str = "doc_id", text_column: str = "text",
                        min_content: float = MIN_CONTENT_SHARE) -> DataFrame:
    """Word and line counts of every whole text, whether it fails the base rules, its share of
    words in content lines, and whether it is kept. A null or empty text has no words and fails."""

    def begin():
        def rules(texts):
            parts = []
            for _, data, offsets in text_blocks(texts):
                stats = TextStats(data, offsets)
                bounds = np.searchsorted(stats.line_row, np.arange(stats.rows + 1))
                labels = best_labels(line_features(stats) @ field.weights, bounds, field.transitions)
                content = np.bincount(stats.line_row, labels * stats.line_words, stats.rows)
                repeated = np.bincount(stats.word_row, stats.repeated_words(), stats.rows).astype(np.int64)
                failed = (stats.n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * stats.n_words)
                share = content / np.maximum(stats.n_words, 1)
                parts.append((stats.n_words, stats.word_chars(), stats.per_row(stats.symbols()),
                              np.bincount(stats.line_row, stats.repeated_lines(), stats.rows).astype(np.int64),
                              repeated, failed, ~failed & (share >= min_content), share))
            return [np.concatenate(x) for x in zip(*parts)]
        return rules

    return map_texts(docs, [id_column], text_column,
                     "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                     "base_failed boolean, kept boolean, content_share double", begin)
