"""Finding benchmark items in documents, paraphrases included, by latent semantic retrieval.

Passages of all documents are TF-IDF vectors over the words that benchmark items use. A
randomised SVD of them, summed up over all tasks, gives a small latent space. Passages close
to a part of an item there are candidates. Three checks decide: enough of the item's words by
rarity, the words of its end (its answer), and a longest common subsequence whose words lie
close together.

The benchmark is the stated query set: it is taken in blocks of bounded size, each against
all documents.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.arrays import text_blocks, word_bounds, word_hashes
from quarterdeck.sources.sinks import ensure_checkpoint_dir

BLOCK_ITEMS = 2000
STEP = 10  # words between the starts of neighbouring passages
PASSAGE = 4  # steps in a passage
LATENT = 64
MIN_COSINE = 0.5
MIN_WEIGHT = 0.5  # least length of a passage's latent vector against that of the item's part
MIN_COMMON = 0.6  # share of an item's words found in order, and of their rarity in any order
SPREAD = 1.5  # longest stretch that may hold them, in lengths of the item
LONG_ITEM = 256  # words from which a searched stretch is hardly longer than the item
MIN_ANSWER = 0.5  # share of its last words found
ANSWER = 6
PARTS = 16  # slices of the latent basis that are summed apart
FAN_IN = 64  # matrices that one step adds up
CACHED_ROWS = 2048  # latent vectors summed at a time

# Punctuation does not count: small letters, digits and parts of longer characters stay.
_PLAIN = np.full(256, 0x20, np.uint8)
for _low, _high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
    _PLAIN[_low:_high] = np.arange(_low, _high)


class Items(NamedTuple):
    ids: list
    words: list[np.ndarray]
    vocabulary: np.ndarray  # sorted hashes
    marks: np.ndarray  # quick test of a hash's top bits


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = _PLAIN[data]
    starts, ends, rows = word_bounds(data, offsets)
    return word_hashes(data, starts, ends), rows


def _items(rows: list) -> Items:
    words = []
    for _, data, offsets in text_blocks(pa.array([r[1] for r in rows], pa.string())):
        hashes, bounds = _words(data, offsets)
        words += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    vocabulary = np.unique(np.concatenate(words))
    marks = np.zeros(1 << 20, bool)
    marks[(vocabulary >> np.uint64(44)).astype(np.int64)] = True
    return Items([r[0] for r in rows], words, vocabulary, marks)


def _known(hashes: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Places of benchmark words in a block of words, and their numbers in the vocabulary."""
    at = np.flatnonzero(items.marks[(hashes >> np.uint64(44)).astype(np.int64)])
    code = np.minimum(np.searchsorted(items.vocabulary, hashes[at]), len(items.vocabulary) - 1)
    good = items.vocabulary[code] == hashes[at]
    return at[good], code[good]


def _steps(at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the step in which each word lies, and each row's offsets in the steps."""
    bounds = np.r_[0, np.cumsum(-(-np.diff(rows) // STEP))]
    row = np.searchsorted(rows, at, "right") - 1
    return bounds[row] + (at - rows[row]) // STEP, bounds


def group_sums(rows: np.ndarray, at: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Sum of ``rows[at]`` for each group of places; groups start at ``begin``. Few rows are taken at
    a time, so that they stay in the processor's cache."""
    out = np.empty((len(begin), rows.shape[1]), rows.dtype)
    ends = np.r_[begin[1:], len(at)]
    group = 0
    while group < len(begin):
        first = begin[group]
        end = max(group + 1, int(np.searchsorted(ends, first + CACHED_ROWS, "right")))
        out[group:end] = np.add.reduceat(rows[at[first:ends[end - 1]]], begin[group:end] - first)
        group = end
    return out


def _summed(docs: DataFrame, items: Items, width: int, add) -> np.ndarray:
    """Sum over all documents of a matrix with a row for each vocabulary word. Each task adds up
    its own; slices of these matrices are then added ``FAN_IN`` at a time until one is left, so no
    step grows with the number of tasks. ``add`` gets the number of passages
    in a block of texts, and the passage and vocabulary number of each benchmark word there."""
    size = len(items.vocabulary)

    def collect(batches):
        total = np.zeros((size, width))
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                hashes, rows = _words(data, offsets)
                at, code = _known(hashes, items)
                step, bounds = _steps(at, rows)
                total += add(-(-bounds[-1] // PASSAGE), step // PASSAGE, code)
        parts = np.array_split(total.astype(np.float32), PARTS)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())], names=["part", "total"])

    def merge(group):
        total = sum(np.frombuffer(x, np.float32).astype(np.float64) for x in group["total"])
        return pd.DataFrame({"part": group["part"].iloc[:1], "task": group["task"].iloc[:1] // FAN_IN, "total": [total.astype(np.float32).tobytes()]})

    schema = "part int, task int, total binary"
    parts = docs.mapInArrow(collect, "part int, total binary").select("part", F.spark_partition_id().alias("task"), "total").checkpoint()
    left = parts.agg(F.max("task")).first()[0] or 0
    while left:
        parts = parts.groupBy("part", F.floor(F.col("task") / FAN_IN)).applyInPandas(merge, schema)
        left //= FAN_IN
    parts = parts.orderBy("part").collect()
    return np.concatenate([np.frombuffer(r["total"], np.float32) for r in parts] or [np.zeros(size * width)]).reshape(size, width)


def latent_space(docs: DataFrame, items: Items, latent: int = LATENT) -> np.ndarray:
    """Each benchmark word's latent vector: its direction among the main directions of all
    passages, weighted by its rarity. Every word keeps a weight above zero: the words of an item
    that many documents hold are frequent for that reason alone."""
    size = len(items.vocabulary)

    def frequency(passages, passage, code):
        found = np.bincount(np.unique(passage * size + code) % size, minlength=size)
        return np.stack([found, np.full(size, passages)], 1)

    found, passages = _summed(docs, items, 2, frequency).T
    weight = np.log1p(passages / np.maximum(found, 1))
    width = min(latent, size)
    random = np.random.default_rng(11).standard_normal((size, width)).astype(np.float32)
    spread = weight[:, None].astype(np.float32) * random

    def project(passages, passage, code):
        if not len(code):
            return 0
        begin = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        back = group_sums(spread, code, begin)
        holder = np.repeat(np.arange(len(begin)), np.diff(np.r_[begin, len(code)]))
        order = np.argsort(code.astype(np.min_scalar_type(size)), kind="stable")  # small numbers sort faster
        first = np.flatnonzero(np.r_[True, code[order][1:] != code[order][:-1]])
        out = np.zeros((size, width))
        out[code[order][first]] = group_sums(back, holder[order], first)
        return out * weight[:, None]

    # The squared matrix times random vectors spans its main directions (one pass, no matrix
    # of passages is ever built); its small core gives their order and scale.
    image = _summed(docs, items, width, project)
    shift = 1e-6 * (np.linalg.norm(image) + 1e-9)
    image = image + shift * random
    core = random.T @ image
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    basis = np.linalg.svd(image @ (vectors / np.sqrt(np.maximum(values, shift))), full_matrices=False)[0]
    basis /= np.maximum(np.linalg.norm(basis, axis=1, keepdims=True), 1e-12)
    return (weight[:, None] * basis).astype(np.float32)


def common_words(text: np.ndarray, item: np.ndarray) -> int:
    """Length of the longest common subsequence of two word sequences."""
    best = np.zeros(len(item) + 1, np.int64)
    for word in text[np.isin(text, item)]:
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + (item == word)))
    return int(best[-1])


def close_common_words(text: np.ndarray, item: np.ndarray, reach: int) -> int:
    """The same for the best stretch of at most ``reach`` words of the text."""
    # Latest start of a stretch that has k words in common with the item's first j, for all j and k.
    starts = np.full((len(item) + 1, len(item) + 1), -1 - reach, np.int32)
    best = 0
    for at in np.flatnonzero(np.isin(text, item)):
        starts[:, 0] = at
        same = np.flatnonzero(item == text[at])
        starts[same + 1, 1:] = np.maximum(starts[same + 1, 1:], starts[same, :-1])
        starts[same[0] + 1:] = np.maximum.accumulate(starts[same[0] + 1:], axis=0)
        best = max(best, int(np.flatnonzero(starts[-1] > at - reach)[-1]))
    return best


def part_starts(size: int) -> np.ndarray:
    """Starts of the evenly spread parts of passage length that cover an item of ``size`` words."""
    length = PASSAGE * STEP
    return np.linspace(0, max(size - length, 0), max(-(-size // length), 1)).astype(int)


def _with_words(places: np.ndarray, size: int, codes: list[np.ndarray], rarity: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which stretches ``low:high`` have enough of their item's words and of its last ones, in any
    order. ``places`` holds vocabulary number * ``size`` + position of each benchmark word, sorted;
    ``item`` is sorted too. ``rarity`` weighs the words of the vocabulary."""
    places = np.r_[places, np.iinfo(np.int64).max]
    found = [np.zeros(0, np.int64)]
    bounds = np.flatnonzero(np.r_[True, item[1:] != item[:-1], True]) if len(item) else []
    for begin, end in zip(bounds[:-1], bounds[1:]):
        word = codes[item[begin]] * size
        held = places[np.searchsorted(places, word + low[begin:end, None])] < word + high[begin:end, None]
        weight = rarity[codes[item[begin]]]
        good = (held.mean(1) >= MIN_COMMON) & (held @ weight >= MIN_COMMON * weight.sum()) & (held[:, -ANSWER:].mean(1) >= MIN_ANSWER)
        found.append(begin + np.flatnonzero(good))
    return np.concatenate(found)


def _search(docs: DataFrame, items: Items, space: np.ndarray, id_type: str, item_type: str) -> DataFrame:
    # An item longer than a passage is searched by parts of that length, which cover all of it.
    parts = [(i, words[at:at + PASSAGE * STEP]) for i, words in enumerate(items.words) for at in part_starts(len(words))]
    owner = np.array([i for i, _ in parts])
    codes = [_known(words, items)[1] for words in items.words]
    rarity = np.linalg.norm(space, axis=1)
    lengths = np.array([len(words) for words in items.words])
    queries = np.stack([space[_known(words, items)[1]].sum(0) for _, words in parts])
    rows_at_once = max(1, min(1 << 14, (1 << 25) // len(parts)))
    sizes = np.linalg.norm(queries, axis=1)
    queries /= np.maximum(sizes, 1e-9)[:, None]

    def find(batches):
        for batch in batches:
            hits = {}
            for first, data, offsets in text_blocks(batch.column(1)):
                hashes, rows = _words(data, offsets)
                at, code = _known(hashes, items)
                if not len(at):
                    continue
                step, bounds = _steps(at, rows)
                begin = np.flatnonzero(np.r_[True, step[1:] != step[:-1]])
                steps = np.zeros((bounds[-1] + PASSAGE, space.shape[1]), np.float32)
                steps[step[begin]] = group_sums(space, code, begin)
                passages = sum(steps[i:len(steps) - PASSAGE + i] for i in range(PASSAGE))
                weights = np.linalg.norm(passages, axis=1)
                dense = np.flatnonzero(weights > 0)
                best = []
                for low in range(0, len(dense), rows_at_once):
                    some = dense[low:low + rows_at_once]
                    cosine = (passages[some] / weights[some][:, None]) @ queries.T
                    where, part = np.divmod(np.flatnonzero(cosine >= MIN_COSINE), len(parts))
                    heavy = weights[some[where]] >= MIN_WEIGHT * sizes[part]
                    best.append((some[where[heavy]], owner[part[heavy]], cosine[where[heavy], part[heavy]]))
                where, item, value = (np.concatenate(x) for x in zip(*best))
                row = np.searchsorted(bounds, where, "right") - 1
                # Passages that start within one passage length are checked as one stretch.
                stretch = (where - bounds[row]) // PASSAGE
                order = np.lexsort((-value, stretch, row, item))
                same = (np.diff(item[order]) == 0) & (np.diff(row[order]) == 0) & (np.diff(stretch[order]) == 0)
                order = order[np.r_[True, ~same][:len(order)]]
                item, row, value, size = item[order], row[order], value[order], lengths[item[order]]
                start = rows[row] + stretch[order] * PASSAGE * STEP
                # The item may start before the passages and end after them.
                low = np.maximum(start - size, rows[row])
                high = np.minimum(start + size + (2 * PASSAGE - 1) * STEP, rows[row + 1])
                likely = _with_words(np.sort(code * len(hashes) + at), len(hashes), codes, rarity, item, low, high)
                # The closest stretch that holds the item counts for each text.
                for k in likely[np.argsort(-value[likely], kind="stable")]:
                    key = first + row[k], int(item[k])
                    if key not in hits:
                        stretch, words = hashes[low[k]:high[k]], items.words[item[k]]
                        common = common_words(stretch, words) if size[k] > LONG_ITEM else close_common_words(stretch, words, int(np.ceil(SPREAD * size[k])))
                        share = common / size[k]
                        if share >= MIN_COMMON:
                            hits[key] = (float(value[k]), share)
            keys = list(hits)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([r for r, _ in keys], pa.int64())), pa.array([items.ids[i] for _, i in keys], pa_item),
                 pa.array([hits[k][0] for k in keys], pa.float64()), pa.array([hits[k][1] for k in keys], pa.float64())], names=["id", "item", "cosine", "common_share"])

    pa_item = pa.array(items.ids).type
    return docs.mapInArrow(find, f"id {id_type}, item {item_type}, cosine double, common_share double")


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it holds: both ids, ``cosine`` in the
    latent space and ``common_share`` of the item's words found in order.

    Null or empty texts hold and match nothing. Equal items are all reported; so are repeated
    documents. An empty benchmark gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark.select(benchmark[item_column].alias("item"), F.lower(benchmark[item_text]).alias("text")).where("length(trim(text)) > 0")
    texts = docs.select(docs[id_column].alias("id"), F.lower(docs[text_column]).alias("text"))
    blocks = -(-items.count() // BLOCK_ITEMS)
    id_type, item_type = docs.schema[id_column].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        some = _items(rows) if rows else None
        if some and len(some.vocabulary):
            found.append(_search(texts, some, latent_space(texts.select("text"), some), id_type, item_type))
    none = docs.sparkSession.createDataFrame([], f"id {id_type}, item {item_type}, cosine double, common_share double")
    return reduce(DataFrame.union, found or [none]).toDF(id_column, item_column, "cosine", "common_share")
