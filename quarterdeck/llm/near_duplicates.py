"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents with equal shingle sets form a class, so exact copies cost nothing further. Classes
that share a band of their signatures are candidates. A candidate's signatures are compared
batch by batch; it is dropped as soon as the posterior chance of enough similarity falls below
a chosen miss probability. Survivors are confirmed on their full shingle sets.

Within a bucket of candidates, every class is first compared with the bucket's smallest one
only, which links a large group of copies at once. What is still apart after that is compared
block by block, so neither a bucket nor its pairs meet in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.arrays import mixed, prefix_hashes, span_hashes, text_blocks, word_bounds, word_hashes
from quarterdeck.llm.documents import map_texts
from quarterdeck.llm.word_stats import earlier_equal
from quarterdeck.operators.components import connected_components
from quarterdeck.sources.sinks import ensure_checkpoint_dir

WORDS = 5
SIMILARITY = 80  # percent
BANDS, BAND_ROWS = 20, 4
MISS = 1e-5  # chance of dropping a pair that is similar enough
BATCH = 16  # hashes compared at a time
BLOCK = 512  # classes of one bucket compared in one step

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, text after text, and each text's offsets in them.
    A text with fewer words has one shingle of all its words; one without words has none."""
    data = _LOWER[data]
    starts, ends, rows = word_bounds(data, offsets)
    prefix = prefix_hashes(word_hashes(data, starts, ends))
    counts = np.diff(rows)
    per_row = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(counts)), per_row)
    first = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row) + rows[row]
    shingles = span_hashes(prefix, first, np.minimum(first + words, rows[row + 1]))
    fresh = ~earlier_equal(shingles, row)[0]
    return shingles[fresh], np.searchsorted(row[fresh], np.arange(len(counts) + 1))


def signatures(shingles: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash values for each text; texts without shingles have zeros."""
    full = np.diff(offsets) > 0
    out = np.zeros((len(full), size), np.uint32)
    if full.any():
        keys = mixed(np.arange(1, 2 * size + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, size)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for i in range(size):
            out[full, i] = np.minimum.reduceat((short ^ keys[0, i]) * (keys[1, i] | np.uint32(1)), offsets[:-1][full])
    return out


def least_matches(similarity: float, miss: float, size: int, batch: int = BATCH) -> list[int]:
    """Fewest equal hashes after each batch that leave a chance of ``miss`` or more for a pair of
    at least ``similarity``, with every similarity equally likely beforehand."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    above = grid >= similarity
    out = []
    for n in range(batch, size + 1, batch):
        for matches in range(n + 1):
            log = matches * np.log(grid) + (n - matches) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[above].sum() >= miss * density.sum():
                break
        out.append(matches)
    return out


def _signed(docs: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    """Each document's shingle count, ``node`` (a hash of its whole set) and signature."""

    def sign(texts):
        parts = []
        for _, data, offsets in text_blocks(texts):
            shingles, rows = shingle_sets(data, offsets, words)
            total = np.r_[np.uint64(0), np.cumsum(mixed(shingles))]
            sizes = np.diff(rows)
            parts.append((sizes, mixed(total[rows[1:]] - total[rows[:-1]] + sizes.astype(np.uint64)).view(np.int64),
                          signatures(shingles, rows, BANDS * BAND_ROWS)))
        sizes, nodes, signed = (np.concatenate(x) for x in zip(*parts))
        return [sizes, nodes, pa.array([x.tobytes() for x in signed], pa.binary())]

    return map_texts(docs, [id_column], text_column, "n_shingles long, node long, signature binary", lambda: sign)


def _banded(classes: DataFrame) -> DataFrame:
    """One row for each class and band: ``bucket``, ``node``, ``signature``."""

    def split(batches):
        for batch in batches:
            n = batch.num_rows
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(n, BANDS, BAND_ROWS)
            bucket = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(BAND_ROWS):
                bucket = mixed(bucket + values[:, :, i])
            # A bucket's number tells its band: the remainder by their count.
            bucket = (bucket >> np.uint64(8)) * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.ravel().view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), BANDS))], names=["bucket", "node"])

    return classes.select("node", "signature").mapInArrow(split, "bucket long, node long")


def _likely(pairs: DataFrame, classes: DataFrame, similarity: float, miss: float) -> DataFrame:
    """Pairs (a, b) that no batch of their signatures rules out."""
    needed = least_matches(similarity, miss, BANDS * BAND_ROWS)

    def compare(batches):
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32).reshape(batch.num_rows, -1) for i in (2, 3))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for i, least in enumerate(needed):
                part = slice(i * BATCH, (i + 1) * BATCH)
                matches = matches + (left[alive, part] == right[alive, part]).sum(1)
                alive, matches = alive[matches >= least], matches[matches >= least]
            yield pa.RecordBatch.from_arrays([x.take(pa.array(alive)) for x in batch.columns[:2]], names=["a", "b"])

    signed = classes.select("node", "signature")
    both = pairs.join(signed.toDF("a", "left"), "a").join(signed.toDF("b", "right"), "b").select("a", "b", "left", "right")
    return both.mapInArrow(compare, "a long, b long")


def _apart(buckets: DataFrame, classes: DataFrame, parts: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links (a, b) between classes of one bucket that lie in different components so far.

    A bucket's classes are dealt to blocks, and each two blocks meet in a task of their own. A
    first step names the classes with a likely partner there, once for all buckets that the two
    share. A second one compares the full sets of those classes and returns just enough links to
    join what belongs together, so a group of many copies gives no more links than members.
    """
    needed = least_matches(percent / 100, miss, BANDS * BAND_ROWS)
    placed = buckets.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_buckets = (
        placed.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("node").alias("first"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        .where(F.col("low") != F.col("high")).drop("low", "high")
    )
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = placed.join(open_buckets, "bucket").withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("bucket", "first", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "mine", "node", "component")
    met = met.join(classes.select("node", "signature"), "node")

    def sides(group):
        one, two = (group[group["mine"] == group[c].iloc[0]] for c in ("i", "j"))
        new = one["component"].to_numpy()[:, None] != two["component"].to_numpy()
        # The bucket's first class has met all others already.
        new &= (one["node"] != one["first"]).to_numpy()[:, None] & (two["node"] != two["first"]).to_numpy()
        return one, two, new

    def name_likely(group):
        one, two, new = sides(group)
        left, right = (np.frombuffer(b"".join(x["signature"]), np.uint32).reshape(len(x), -1) for x in (one, two))
        a, b = np.nonzero(new)
        band = int(group["bucket"].iloc[0]) % BANDS
        for earlier in range(band):
            part = slice(earlier * BAND_ROWS, (earlier + 1) * BAND_ROWS)
            fresh = (left[a, part] != right[b, part]).any(1)
            a, b = a[fresh], b[fresh]
        matches = np.zeros(len(a), np.int64)
        for k, least in enumerate(needed):
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches = matches + (left[a, part] == right[b, part]).sum(1)
            good = matches >= least
            a, b, matches = a[good], b[good], matches[good]
        named = np.union1d(one["node"].to_numpy()[a], two["node"].to_numpy()[b])
        return group[group["node"].isin(named)].drop(columns="signature")

    def link(group):
        one, two, new = sides(group)
        shingles = [np.concatenate([*x["shingles"], np.zeros(0, np.int64)]) for x in (one, two)]
        sizes = [np.array([len(y) for y in x["shingles"]], np.int64) for x in (one, two)]
        rows = [np.repeat(np.arange(len(n)), n) for n in sizes]
        shared = np.intersect1d(*shingles)
        common = np.zeros(new.shape, np.float32)
        places = [np.minimum(np.searchsorted(shared, x), max(len(shared) - 1, 0)) for x in shingles]
        found = [shared[at] == x if len(shared) else np.zeros(len(x), bool) for at, x in zip(places, shingles)]
        for low in range(0, len(shared), 4096):
            held = [np.zeros((len(n), 4096), np.float32) for n in sizes]
            for table, at, row, good in zip(held, places, rows, found):
                here = good & (at >= low) & (at < low + 4096)
                table[row[here], at[here] - low] = 1
            common += held[0] @ held[1].T
        similar = new & (100 * common >= percent * (sizes[0][:, None] + sizes[1] - common))
        left, right = one["node"].to_numpy(), two["node"].to_numpy()
        root, links = {}, []

        def top(x):
            while root.get(x, x) != x:
                x = root[x]
            return x

        for a, b in zip(*np.nonzero(similar)):
            x, y = top(left[a]), top(right[b])
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((left[a], right[b]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    likely = met.groupBy("bucket", "i", "j").applyInPandas(name_likely, met.drop("signature").schema)
    return likely.join(sets, "node").groupBy("bucket", "i", "j").applyInPandas(link, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    sized = both.select("a", "b", F.size("left").alias("n"), F.size("right").alias("m"), F.size(F.array_intersect("left", "right")).alias("common"))
    return sized.where(100 * F.col("common") >= percent * (F.col("n") + F.col("m") - F.col("common"))).select("a", "b")


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = SIMILARITY, miss: float = MISS,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents linked by shingle sets of at least ``percent`` similarity.

    Returns for each row its id, ``n_shingles``, ``component_id`` (smallest id in its group) and
    ``kept`` (whether it is that smallest one). A text without words, or a null one, is linked
    with nothing. Rows that share an id and a text share one result; a null id stays alone.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = _signed(docs, id_column, text_column, words).withColumnRenamed(id_column, "id").checkpoint()
    full = signed.where("n_shingles > 0 and id is not null")
    classes = full.groupBy("node").agg(F.min(F.struct("id", "signature")).alias("least")).select("node", "least.*").checkpoint()
    buckets = _banded(classes)
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    buckets = buckets.join(shared, "bucket").select("bucket", "node", "a").checkpoint()
    first = buckets.where("node != a").select("a", F.col("node").alias("b")).distinct()
    likely = _likely(first, classes, percent / 100, miss).checkpoint()

    # Shingle sets of every class that may be linked; texts are read again for these alone.
    wanted = buckets.select("node").distinct().join(classes, "node").select("node", "id")
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).join(wanted, "id")

    def collect_sets(texts):
        lists = [pa.array([], pa.list_(pa.int64()))]
        for _, data, offsets in text_blocks(texts):
            shingles, rows = shingle_sets(data, offsets, words)
            lists.append(pa.ListArray.from_arrays(rows.astype(np.int32), shingles.view(np.int64)))
        return [pa.concat_arrays(lists)]

    sets = map_texts(texts, ["node"], "text", "shingles array<long>", lambda: collect_sets).dropDuplicates(["node"]).checkpoint()

    def grouped(links):
        ends = links.select(F.col("a").alias("key"), F.explode(F.array("a", "b")).alias("node"))
        return connected_components(ends)

    links = _confirmed(likely, sets, percent).checkpoint()
    apart = _apart(buckets.drop("a"), classes, grouped(links), sets, percent, miss).checkpoint()
    parts = grouped(links.union(apart)) if not apart.isEmpty() else grouped(links)
    members = classes.select("node", "id").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = members.groupBy("component").agg(F.min("id").alias("component_id"))
    named = members.join(smallest, "component").select("node", "component_id")
    found = signed.join(named, (signed["node"] == named["node"]) & (signed["n_shingles"] > 0) & signed["id"].isNotNull(), "left")
    group = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_column), "n_shingles", group.alias("component_id"), F.col("id").eqNullSafe(group).alias("kept"))
