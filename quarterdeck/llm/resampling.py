"""Drawing the documents of a corpus that are most like a target collection.

Features are runs of one to three words, hashed into buckets. A bucket's gain tells how much more
frequent its features are in the target than in the corpus. A document's weight is the sum of its
features' gains; noise fixed by its id turns the highest scores into a random draw with
probabilities in proportion to the weights (the Gumbel trick).

The texts of a batch are joined with sentinels between them, so that one pass of a regular
expression finds all words. Runs that reach across a sentinel are masked out. Hashes of runs
are put together from those of their words, since CRC-32 is linear.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.llm.arrays import text_blocks
from quarterdeck.llm.documents import map_texts
from quarterdeck.sources.sinks import ensure_checkpoint_dir

BUCKETS = 10_000
LONGEST_RUN = 3
PERCENT = 5
MIN_WORDS = 20
SEED = 42

SENTINEL = b"\0"
# Digits, small letters and every byte of a character outside ASCII.
WORD_OR_SENTINEL = re.compile(rb"[0-9a-z\x80-\xff]+|\0")
BETWEEN_WORDS = re.compile(rb"[^0-9a-z\x80-\xff]")
# Bytes searched at a time, cut between words, which bounds the words held as Python objects.
SEARCHED_BYTES = 1 << 20


def _zero_byte_tables(count: int = 32) -> np.ndarray:
    """What 2**k zero bytes at the end do to a CRC-32, by k, byte of the CRC and its value."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> 1) ^ np.where(step & 1, np.uint32(0xEDB88320), np.uint32(0))
    values = np.arange(256, dtype=np.uint32)
    tables = np.empty((count, 4, 256), np.uint32)
    tables[0] = [step, values, values << 8, values << 16]
    for k in range(1, count):
        tables[k] = [_look_up(tables[k - 1], _look_up(tables[k - 1], values << (8 * i))) for i in range(4)]
    return tables


def _look_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


ZERO_BYTES = _zero_byte_tables()


def joined_crc(first: np.ndarray, then: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of pairs of strings from those of their parts; ``sizes`` are the second parts' bytes."""
    moved = first.copy()
    for k in range(int(sizes.max(initial=0)).bit_length()):
        some = np.flatnonzero((sizes >> k) & 1)
        moved[some] = _look_up(ZERO_BYTES[k], moved[some])
    return moved ^ then


def _pieces(data: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(data):
        cut = BETWEEN_WORDS.search(data, min(start + SEARCHED_BYTES, len(data)))
        end = cut.start() if cut else len(data)
        yield data[start:end]
        start = end


def batch_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: words of each text, then bucket and text number of every feature."""
    for row, data, offsets in text_blocks(texts):
        raw = data.tobytes().lower().replace(SENTINEL, b" ")
        joined = b"".join(raw[a:b] + SENTINEL for a, b in zip(offsets[:-1], offsets[1:]))
        crcs, sizes = [], []
        for piece in _pieces(joined):
            found = WORD_OR_SENTINEL.findall(piece)
            crcs.append(np.fromiter(map(crc32, found), np.uint32, len(found)))
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        crc, size = np.concatenate(crcs), np.concatenate(sizes)
        ends = np.flatnonzero((size == 1) & (crc == crc32(SENTINEL)))
        words = np.ones(len(crc), bool)
        words[ends] = False
        crc, size = crc[words], size[words]
        starts = ends - np.arange(len(ends))  # words before the end of each text
        text = np.searchsorted(starts, np.arange(len(crc)), "right")

        buckets, owners = [crc % BUCKETS], [text]
        spaced = joined_crc(np.full(len(crc), crc32(b" "), np.uint32), crc, size)
        run = crc
        for more in range(1, LONGEST_RUN):
            run = joined_crc(run[:-1], spaced[more:], size[more:] + 1)
            inside = text[more:] == text[:len(run)]
            buckets.append(run[inside] % BUCKETS)
            owners.append(text[more:][inside])
        yield np.diff(starts, prepend=0), np.concatenate(buckets), np.concatenate(owners)


def count_features(docs: DataFrame, text_column: str = "text") -> list[int]:
    """How many features all texts have in each bucket."""
    def run(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, buckets, _ in batch_features(batch.column(0)):
                counts += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], names=["bucket", "n"])

    counted = docs.select(text_column).mapInArrow(run, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = [0] * BUCKETS
    for row in counted.collect():  # at most one row for each bucket
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """1000 times the log of how much more frequent each bucket is in the target, rounded down."""
    in_corpus, in_target = sum(corpus) + BUCKETS, sum(target) + BUCKETS
    return [math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in zip(corpus, target)]


def draw_like_target(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, n_features, weight, score and rank of every document.

    ``PERCENT`` of the documents with ``MIN_WORDS`` words or more are drawn, those with the highest
    scores, ties to the smaller id. ``rank`` counts them from 1 and is null for all others. A null
    text has no words. Repeated rows are ranked one by one; empty tables give no rows.
    """
    gains = np.array(bucket_gains(count_features(docs, text_column), count_features(target, "text")), np.int64)

    def begin():
        def compute(texts):
            words, features, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for sizes, buckets, owners in batch_features(texts):
                words.append(sizes)
                features.append(np.bincount(owners, minlength=len(sizes)))
                weights.append(np.bincount(owners, gains[buckets], len(sizes)).astype(np.int64))
            return [np.concatenate(x) for x in (words, features, weights)]
        return compute

    weighed = map_texts(docs, [id_column], text_column, "_words bigint, n_features bigint, weight bigint", begin)
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))).withColumn("_may", F.col("_words") >= MIN_WORDS)
    return _ranked(scored, id_column).select(id_column, "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, id_column: str) -> DataFrame:
    """Number the documents in order of score, over range partitions, and keep the drawn ones' ranks.

    The sorted rows are a checkpoint, so that numbers and counts rest on one partitioning. So are the
    scored ones, since finding the ranges reads them once more.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    scored = scored.checkpoint()
    order = [F.desc("_may"), F.desc("score"), F.asc(id_column)]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place")).checkpoint()
    parts = placed.groupBy("_part").agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"), F.count(F.when(F.col("_may"), 1)).alias("_able"))
    # One row for each partition.
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    drawn = F.floor(F.sum("_able").over(Window.partitionBy()) * PERCENT / 100)
    parts = parts.select("_part", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"), drawn.alias("_drawn"))
    place = F.col("_place") + F.col("_shift")
    return placed.join(F.broadcast(parts), "_part").withColumn("rank", F.when(place <= F.col("_drawn"), place))
