"""Removal of byte strings that occur more than once, with suffix arrays.

Candidate stretches (see ``repeats``) are sharded by anchor. Each shard sorts its suffixes by
Larsson-Sadakane refinement and takes common prefixes of neighbours as in Kasai's method.
Where one anchor fills several shards, their sorted windows are merged by binary search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterdeck.llm.arrays import BYTE_VALUES, prefix_hashes, span_hashes
from quarterdeck.llm.repeats import by_anchor, covered, edge_texts, recurring_places, shared_runs, with_removals

LENGTH = 200  # bytes
GRAM = 48
SHARD_BYTES = 2 << 20


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` bytes or more."""
    n = len(data)
    words = np.zeros(n + 8, np.uint64)
    words[:n] = data
    key = np.zeros(n, np.uint64)
    for i in range(7):  # seven bytes and room for the end of the text
        key = (key << np.uint64(8)) | (words[i:n + i] + np.uint64(0))
    order = np.argsort(key)
    rank = np.zeros(n, np.int64)
    new = np.r_[True, key[order][1:] != key[order][:-1]]
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    done = 7
    while done < depth:
        # Groups of equal rank are refined by the rank of what follows; sorted ones stay.
        first = rank[order]
        tied = np.flatnonzero((np.r_[first[1:], -1] == first) | (np.r_[-1, first[:-1]] == first))
        if not len(tied):
            break
        suffix = order[tied]
        after = suffix + done
        key = rank[suffix] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        sort = np.argsort(key)
        suffix, key = suffix[sort], key[sort]
        order[tied] = suffix
        new = np.r_[True, key[1:] != key[:-1]]
        rank[suffix] = np.maximum.accumulate(np.where(new, tied, 0))
        done *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Length, up to ``limit`` or more, that each suffix shares with the one sorted before it.

    If the suffix one byte earlier has its neighbour one byte earlier too, it shares one byte
    more. So only the first of such a row of suffixes is compared byte by byte.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    head = np.r_[True, before[1:] != before[:-1] + 1] | (before < 0)
    at = np.flatnonzero(head & (before >= 0))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(n, np.uint64, padded, strides=(1,))
    shared = np.zeros(n, np.int64)
    # A row's head needs its whole length; later members lose one byte each.
    need = limit + np.diff(np.r_[np.flatnonzero(head), n])[np.searchsorted(np.flatnonzero(head), at)]
    a, b = at, before[at]
    while len(at):
        x = np.maximum(a, b) + shared[at]
        inside = x < n
        same = inside.copy()
        same[inside] = words[(a + shared[at])[inside]] == words[(b + shared[at])[inside]]
        differs = inside & ~same
        if differs.any():
            bits = words[(a + shared[at])[differs]] ^ words[(b + shared[at])[differs]]
            low = bits & (~bits + np.uint64(1))
            shared[at[differs]] += (np.log2(low.astype(np.float64)).astype(np.int64)) // 8
        shared[at[same]] += 8
        go = same & (shared[at] < need)
        at, a, b, need = at[go], a[go], b[go], need[go]
    starts = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    return np.where(before >= 0, np.maximum(shared[starts] - (np.arange(n) - starts), 0), 0)


def repeated_windows(data: np.ndarray, ends: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``starts`` begin a string of ``length`` bytes found at another of them. ``ends``
    are the ends of the bodies that the data joins; strings do not cross them."""
    order = suffix_array(data, length)
    shared = common_prefixes(data, order, length)
    whole = np.zeros(len(data), bool)
    whole[starts] = True
    # Suffixes too short for a window may lie between two equal ones; they are left out.
    kept = whole[order]
    group = np.cumsum(shared[order] < length)[kept]
    same = group[1:] == group[:-1]
    twice = np.zeros(len(data), bool)
    twice[order[kept]] = np.r_[same, False] | np.r_[False, same]
    return twice[starts]


def _window_starts(bodies: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and position of every window of the joined bodies."""
    owner = np.repeat(np.arange(len(windows)), windows)
    return owner, bodies[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)


def _edge_spans(length: int):
    def search(batches):
        earlier = None  # sorted windows of this anchor's earlier shards: hash, row
        for table, more in by_anchor(batches, SHARD_BYTES):
            table = table.combine_chunks()
            body = table["body"].combine_chunks().cast(pa.large_binary())
            body = body.chunk(0) if isinstance(body, pa.ChunkedArray) else body
            offsets = np.frombuffer(body.buffers()[1], np.int64)[body.offset:body.offset + len(body) + 1]
            data = np.frombuffer(body.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
            offsets = offsets - offsets[0]
            windows = table["windows"].to_numpy().astype(np.int64)
            owner, starts = _window_starts(offsets[:-1], windows)
            twice = repeated_windows(data, offsets[1:], starts, length)
            place = starts - offsets[owner]
            rows = [(table["id"], table["first"].to_numpy(), owner[twice], place[twice])]
            if more or earlier:
                found = span_hashes(prefix_hashes(BYTE_VALUES[data]), starts, starts + length)
                order = np.argsort(found)
                mine = (found[order], owner[order], place[order], table)
                for other in earlier or []:
                    for one, two in ((mine, other), (other, mine)):
                        at = np.minimum(np.searchsorted(two[0], one[0]), len(two[0]) - 1)
                        hit = two[0][at] == one[0]
                        rows.append((one[3]["id"], one[3]["first"].to_numpy(), one[1][hit], one[2][hit]))
                earlier = [*(earlier or []), mine] if more else None
            for ids, first, own, at in rows:
                order = np.lexsort((at, own))
                own, at = own[order], at[order]
                new = np.flatnonzero(np.r_[True, (own[1:] != own[:-1]) | (at[1:] != at[:-1] + 1)]) if len(own) else own
                run = np.diff(np.r_[new, len(own)])
                ids = ids.take(pa.array(own[new])).combine_chunks()
                ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) and ids.num_chunks else ids
                if len(new):
                    yield pa.RecordBatch.from_arrays([ids, pa.array((first[own[new]] + at[new]).astype(np.int32)), pa.array(run.astype(np.int32))],
                                                     names=["id", "first", "windows"])
    return search


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts anywhere else too.

    Returns for each row its id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and
    ``kept`` (remaining bytes). Strings never cross texts; a null text is an empty one. Ids name
    documents: rows that share an id lose the union of their repeated places.
    """
    def elements(data, offsets):
        return BYTE_VALUES[data], offsets

    def body(data, firsts, windows):
        return [data[a:a + n - 1 + length].tobytes() for a, n in zip(firsts.tolist(), windows.tolist())]

    def cut(data, firsts, windows):
        gone = covered(len(data), firsts, windows + length - 1)
        spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])) if len(gone) else 0
        return len(data), int(gone.sum()), spans, data[~gone].tobytes()

    runs = shared_runs(docs, id_column, text_column, elements, length, min(GRAM, length))
    id_type = docs.schema[id_column].dataType.simpleString()
    edges = edge_texts(docs, id_column, text_column, runs, body).repartition("anchor").sortWithinPartitions("anchor")
    partial = edges.mapInArrow(_edge_spans(length), f"id {id_type}, first int, windows int")
    whole = recurring_places(docs, id_column, text_column, runs, elements, length).select("place.id", "place.first", "windows")
    return with_removals(docs, id_column, text_column, whole.union(partial), "n_bytes long, n_removed long, n_spans long, kept binary", cut)
