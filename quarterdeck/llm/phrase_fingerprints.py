"""Fingerprints that tell how well two texts would compress together.

A text is parsed as a Lempel-Ziv compressor does: each phrase is the shortest stretch not yet in
the dictionary, which then joins it. Texts that share much wording share many phrases. The
fingerprint keeps the smallest hashes of the phrase set, from which the likeness of two sets
(shared phrases over all phrases) is estimated without the texts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarterdeck.llm.arrays import BYTE_VALUES, prefix_hashes, span_hashes, text_blocks
from quarterdeck.llm.documents import PART_BYTES

# Hashes in a fingerprint; the likeness has a standard error of at most 1 / (2 * sqrt(HASHES)).
HASHES = 128


class Phrases(NamedTuple):
    """A parsed text: its dictionary and where its phrases end; they follow each other without gaps.

    Every phrase is a known one and one more byte, so the dictionary maps (phrase, byte) to the
    longer phrase. Phrases are numbered in steps of 256, in order of their ends.
    """

    data: bytes
    longer: dict[int, int]
    ends: list[int]


def parse(data: bytes, like: Phrases | None = None) -> Phrases:
    """Phrases of a text's bytes. Those of ``like`` are taken over as far as both texts begin alike."""
    longer: dict[int, int] = {}
    ends: list[int] = []
    if like:
        size = min(len(data), len(like.data))
        parted = np.flatnonzero(np.frombuffer(data, np.uint8, size) != np.frombuffer(like.data, np.uint8, size))
        same = bisect_right(like.ends, int(parted[0]) if len(parted) else size)
        longer, ends = dict(islice(like.longer.items(), same)), like.ends[:same]
    start = ends[-1] if ends else 0
    look_up, phrase, free = longer.get, 0, 256 * (len(ends) + 1)
    for at, byte in enumerate(memoryview(data)[start:], start + 1):
        phrase |= byte
        known = look_up(phrase)
        if known is None:
            longer[phrase] = free
            free += 256
            ends.append(at)
            phrase = 0
        else:
            phrase = known
    return Phrases(data, longer, ends)


def fingerprint(text: Phrases) -> str:
    """The smallest phrase hashes in ascending order, eight hex digits each, joined by spaces."""
    ends = np.fromiter(text.ends, np.int64, len(text.ends))
    prefix = prefix_hashes(BYTE_VALUES[np.frombuffer(text.data, np.uint8)])
    hashes = span_hashes(prefix, np.r_[0, ends[:-1]] if len(ends) else ends, ends) >> np.uint64(32)
    hashes.sort()
    # A few different phrases may have the same 32 bits.
    new = np.r_[True, hashes[1:] != hashes[:-1]] if len(hashes) else slice(0)
    return hashes[new][:HASHES].astype(">u4").tobytes().hex(" ", 4)


def fingerprint_rows(columns: Sequence[pa.Array]) -> list[list[str]]:
    """Fingerprints of several text columns. Each distinct text is parsed once, and a row's later
    texts build on its first, since they are often versions of it."""
    rows = list(zip(*([t or b"" for t in c.cast(pa.binary()).to_pylist()] for c in columns)))
    firsts = {r[0] for r in rows}
    known: dict[bytes, str] = {}
    for first, *others in rows:
        new = [t for t in others if t not in firsts and t not in known]
        if new or first not in known:
            parsed = parse(first)
            known[first] = fingerprint(parsed)
            known.update((t, fingerprint(parse(t, parsed))) for t in new)
    return [[known[r[i]] for r in rows] for i in range(len(columns))]


def fingerprint_texts(docs: DataFrame, columns: Sequence[str], into: dict[str, str]) -> DataFrame:
    """``columns`` of ``docs`` and a fingerprint of each text column in ``into`` (text column: new name).

    Equal texts have equal fingerprints; a null or empty text has an empty one. Rows are
    fingerprinted one by one, so repeated rows stay. Other columns are not read.
    """
    schema = StructType([docs.schema[c] for c in columns] + [StructField(name, StringType()) for name in into.values()])

    def run(batches):
        for batch in batches:
            for row, _, offsets in text_blocks(batch.column(len(columns)), PART_BYTES):
                part = batch.slice(row, len(offsets) - 1).columns
                added = [pa.array(x, pa.string()) for x in fingerprint_rows(part[len(columns):])]
                yield pa.RecordBatch.from_arrays([*part[:len(columns)], *added], names=schema.names)

    source = docs.select(*[docs[c] for c in columns], *[docs[t].alias(f"_text_{i}") for i, t in enumerate(into)])
    return source.mapInArrow(run, schema)


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of phrases that two fingerprints' texts have in common, from 0 to 1.

    It is exact for short texts. Two empty texts are alike (1), an empty one is like no other (0).
    """
    def hashes(value: Column) -> Column:
        return F.filter(F.split(value, " "), lambda h: h != "")

    smallest = F.slice(F.array_sort(F.array_union(hashes(one), hashes(other))), 1, HASHES)
    shared = F.size(F.array_intersect(F.array_intersect(smallest, hashes(one)), hashes(other)))
    return F.when(F.size(smallest) == 0, F.lit(1.0)).otherwise(shared / F.size(smallest))
