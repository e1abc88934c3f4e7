"""Finding recurring windows across a corpus, for removal of repeated passages.

Texts are reduced to anchored runs (see ``anchors``). Each task first joins its equal runs, so
a passage in a third of all documents is one row per task. Runs whose anchor occurs once are
dropped. What is left falls into two parts:

* runs that recur as a whole: every place of them is known without reading text again;
* edges: runs that share an anchor with a different run. They mark where a shared passage
  begins or ends, and their text decides which of their windows recur. Where very many
  different runs share one anchor, as around a line that most texts hold, they do not meet in
  one task: each of their windows is a run of its own, known by anchor and content.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterdeck.llm.anchors import anchored_runs
from quarterdeck.llm.arrays import prefix_hashes, span_hashes, text_blocks
from quarterdeck.sources.sinks import fresh_dir

CROWDED = 20_000  # runs seen by all tasks, from which an anchor's windows are spread

# Turns the bytes of texts into element hashes, and offsets of texts in them.
Elements = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def shared_runs(docs: DataFrame, id_column: str, text_column: str, elements: Elements, window: int, gram: int) -> DataFrame:
    """Runs whose anchor occurs more than once, stored in the shared folder.

    Columns: ``anchor``, ``whole`` (content), ``windows`` (their number), ``places`` (id and first
    element of each occurrence seen by one task), ``total`` (occurrences anywhere), ``earliest``
    (first place by id and position), ``mixed`` (whether other runs share the anchor) and
    ``crowded`` (whether too many of them do for one task).
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()

    def find(batches):
        for batch in batches:
            parts = []
            for row, data, offsets in text_blocks(batch.column(1)):
                values, bounds = elements(data, offsets)
                runs = anchored_runs(values, bounds, window, gram)
                parts.append((runs.anchor, runs.whole, runs.count, row + runs.row, runs.first - bounds[runs.row]))
            anchor, whole, count, row, first = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0, np.uint64)] * 5
            rank = np.zeros(batch.num_rows, np.int64)
            rank[pc.sort_indices(batch.column(0), null_placement="at_start").to_numpy()] = np.arange(batch.num_rows)
            order = np.lexsort((first, rank[row.astype(np.int64)], whole)) if len(whole) else np.zeros(0, np.int64)
            new = np.flatnonzero(np.r_[True, whole[order][1:] != whole[order][:-1]]) if len(whole) else order
            places = pa.StructArray.from_arrays([batch.column(0).take(pa.array(row[order].astype(np.int64))), pa.array(first[order].astype(np.int32))], ["id", "first"])
            one = order[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[one].view(np.int64)), pa.array(whole[one].view(np.int64)), pa.array(count[one].astype(np.int32)),
                 pa.ListArray.from_arrays(np.r_[new, len(order)].astype(np.int32), places)], names=["anchor", "whole", "windows", "places"])

    source = docs.select(docs[id_column], docs[text_column])
    runs = source.mapInArrow(find, f"anchor long, whole long, windows int, places array<struct<id:{id_type},first:int>>").repartition("anchor")
    anchors = runs.groupBy("anchor").agg(F.sum(F.size("places")).alias("uses"), (F.min("whole") != F.max("whole")).alias("mixed"),
                                          (F.count("*") > CROWDED).alias("crowded")).where("uses > 1").drop("uses")
    kept = runs.join(anchors, "anchor")
    folder = fresh_dir(spark, "shared-runs")
    kept.write.parquet(f"{folder}/places")
    kept = spark.read.parquet(f"{folder}/places")
    # The first place of a task's list is its earliest one.
    wholes = kept.groupBy("whole").agg(F.sum(F.size("places")).alias("total"), F.min(F.col("places")[0]).alias("earliest"))
    kept.join(wholes, "whole").write.parquet(f"{folder}/runs")
    return spark.read.parquet(f"{folder}/runs")


def _with_edges(docs: DataFrame, id_column: str, text_column: str, runs: DataFrame) -> DataFrame:
    """Texts with the ``edges`` (first, windows, anchor) of all distinct runs whose earliest place they hold."""
    edges = runs.groupBy("whole").agg(*[F.first(c).alias(c) for c in ("anchor", "windows", "earliest")])
    wanted = edges.groupBy(F.col("earliest.id").alias("id")).agg(F.collect_list(F.struct(F.col("earliest.first").alias("first"), "windows", "anchor")).alias("edges"))
    texts = docs.select(docs[id_column].alias("doc"), docs[text_column].alias("text")).join(wanted, F.col("doc").eqNullSafe(F.col("id")))
    return texts.select("id", "edges", "text")


def recurring_places(docs: DataFrame, id_column: str, text_column: str, runs: DataFrame, elements: Elements, window: int) -> DataFrame:
    """Every ``place`` (id and first element) of runs that recur as a whole, with the number of
    their ``windows`` and their ``earliest`` place. Windows around a crowded anchor are runs of one."""
    whole = runs.where("total > 1").select(F.explode("places").alias("place"), "windows", "earliest")
    crowded = runs.where("mixed and crowded")
    if crowded.isEmpty():
        return whole

    def split(batches):
        for batch in batches:
            lists = batch.column(1)
            flat, ends = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            first, windows, anchor = (flat.field(i).to_numpy() for i in range(3))
            for row, data, offsets in text_blocks(batch.column(2)):
                values, bounds = elements(data, offsets)
                part = slice(ends[row], ends[row + len(offsets) - 1])
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(ends[row:row + len(offsets)]))
                n = windows[part].astype(np.int64)
                edge = np.repeat(np.arange(len(n)), n)
                at = first[part][edge] + np.arange(len(edge)) - np.repeat(np.cumsum(n) - n, n)
                start = bounds[owner[edge]] + at
                content = span_hashes(prefix_hashes(values), start, start + window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[part][edge]), pa.array(content.view(np.int64)), batch.column(0).take(pa.array(row + owner[edge])), pa.array(at.astype(np.int32))],
                    names=["anchor", "content", "id", "first"])

    folder = fresh_dir(docs.sparkSession, "crowded-windows")
    id_type = docs.schema[id_column].dataType.simpleString()
    _with_edges(docs, id_column, text_column, crowded).mapInArrow(split, f"anchor long, content long, id {id_type}, first int").write.parquet(folder)
    single = docs.sparkSession.read.parquet(folder).select("anchor", "content", F.struct("id", "first").alias("place"))
    known = single.groupBy("anchor", "content").agg(F.count("*").alias("total"), F.min("place").alias("earliest")).where("total > 1")
    return whole.union(single.join(known, ["anchor", "content"]).select("place", F.lit(1).alias("windows"), "earliest"))


def edge_texts(docs: DataFrame, id_column: str, text_column: str, runs: DataFrame, cut: Callable) -> DataFrame:
    """One row for each distinct run that shares its anchor with another, crowded ones aside:
    ``anchor``, ``id`` and ``first`` (its earliest place), ``windows`` and ``body``.
    ``cut(data, firsts, windows)`` takes the bodies out of one text's bytes."""
    texts = _with_edges(docs, id_column, text_column, runs.where("mixed and not crowded"))

    def take(batches):
        for batch in batches:
            lists = batch.column(1)
            flat, bounds = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            first, windows, anchor = (flat.field(i).to_numpy() for i in range(3))
            bodies = []
            for row, data, offsets in text_blocks(batch.column(2)):
                for i in range(len(offsets) - 1):
                    part = slice(bounds[row + i], bounds[row + i + 1])
                    bodies += cut(data[offsets[i]:offsets[i + 1]], first[part], windows[part])
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(bounds))))
            yield pa.RecordBatch.from_arrays([pa.array(anchor), ids, pa.array(first), pa.array(windows), pa.array(bodies, pa.binary())],
                                             names=["anchor", "id", "first", "windows", "body"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return texts.mapInArrow(take, f"anchor long, id {id_type}, first int, windows int, body binary")


def by_anchor(batches, limit: int):
    """Gather batches sorted by anchor into tables of about ``limit`` bytes of bodies. A table ends
    between two anchors, unless one anchor alone has more than that; then ``more`` is true."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column(0).to_numpy()
        lengths = np.diff(np.frombuffer(batch.column(4).buffers()[1], np.int32)[batch.column(4).offset:][:batch.num_rows + 1])
        begin = 0
        for end in [*(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(), batch.num_rows]:
            # Rows begin:end share an anchor; earlier ones in ``held`` may share it too.
            if held and size >= limit:
                last = held[-1].column(0)[-1].as_py()
                yield pa.Table.from_batches(held), last == anchors[begin]
                held, size = [], 0
            held.append(batch.slice(begin, end - begin))
            size += int(lengths[begin:end].sum())
            begin = end
    if held:
        yield pa.Table.from_batches(held), False


def with_removals(docs: DataFrame, id_column: str, text_column: str, spans: DataFrame, result: str, cut: Callable) -> DataFrame:
    """Apply ``cut(data, firsts, windows)`` to every text with the spans of its id. ``spans`` has
    ``id``, ``first`` and ``windows``; ``cut`` returns a tuple for the columns in ``result``."""
    grouped = spans.groupBy("id").agg(F.collect_list(F.struct("first", "windows")).alias("_spans"))
    joined = docs.select(docs[id_column], docs[text_column].alias("_text")).join(
        grouped, docs[id_column].eqNullSafe(grouped["id"]), "left").select(id_column, F.coalesce("_spans", F.array()).alias("_spans"), "_text")

    def run(batches):
        for batch in batches:
            lists = batch.column(1)
            flat, bounds = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            first, windows = (flat.field(i).to_numpy() for i in range(2))
            rows = []
            for row, data, offsets in text_blocks(batch.column(2)):
                for i in range(len(offsets) - 1):
                    part = slice(bounds[row + i], bounds[row + i + 1])
                    rows.append(cut(data[offsets[i]:offsets[i + 1]], first[part], windows[part]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))] if rows else [batch.column(0)] * len(names), names=names)

    schema = StructType([docs.schema[id_column], *StructType.fromDDL(result).fields])
    names = schema.names
    return joined.mapInArrow(run, schema)


def covered(size: int, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which of ``size`` elements lie in one of the stretches."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, np.minimum(firsts, size), 1)
    np.add.at(steps, np.minimum(firsts + lengths, size), -1)
    return np.cumsum(steps[:-1]) > 0
