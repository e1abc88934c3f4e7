"""Language identification with bit-sliced Bloom filters over character n-grams.

Each slot of a shared table holds a bitmask with a bit for each of 64 languages; more languages
take more tables. An n-gram is in
the filter of every language whose text uses it regularly. One look-up at its few slots,
joined by AND, returns all those languages at once. A text's hits per language, corrected for
the filter's false positives, decide.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.arrays import mixed, text_blocks
from quarterdeck.llm.documents import map_texts

GRAM = 4  # bytes
SLOT_BITS = 22
MASK_BITS = 64
SEEDS = (0x51, 0xA7, 0xE3)
# An n-gram belongs to a language if it makes up this share of the language's n-grams. At most
# 1 / MIN_SHARE n-grams of a language can, which bounds the model at any corpus size.
MIN_SHARE = 2e-5
UNKNOWN = "und"

# Bytes as n-grams see them: lower-case ASCII letters, all parts of longer characters, and one
# space for anything else.
_FOLDED = np.full(256, 0x20, np.uint8)
_FOLDED[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLDED[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLDED[0x80:] = np.arange(0x80, 0x100)


class LanguageFilters(NamedTuple):
    languages: tuple[str, ...]
    slots: tuple[np.ndarray, ...]  # for each 64 languages, their bitmask for each slot
    false_share: np.ndarray  # share of foreign n-grams each language's filter lets through


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that lie inside one row and have a letter in the middle, and their rows."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    text = _FOLDED[data].astype(np.uint32)
    grams = sum((text[i:len(text) - GRAM + 1 + i] << np.uint32(8 * i) for i in range(GRAM)), np.zeros(1, np.uint32))
    letter = text != 0x20
    good = letter[1:len(text) - 2] | letter[2:len(text) - 1]
    for i in range(1, GRAM):
        cut = offsets[1:-1] - i
        good[cut[(cut >= 0) & (cut < len(good))]] = False
    at = np.flatnonzero(good)
    return grams[at], np.searchsorted(offsets, at, "right") - 1


def _framed(texts: pa.Array) -> pa.Array:
    """Texts with a space on either side, so that short ones have n-grams too."""
    return pc.binary_join_element_wise("", texts.fill_null(""), "", " ")


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(mixed(grams.astype(np.uint64) + (np.uint64(seed) << np.uint64(32))) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for seed in SEEDS]


def learn_languages(docs: DataFrame, language_column: str = "lang", text_column: str = "text",
                    min_share: float = MIN_SHARE) -> LanguageFilters:
    """Filters learned from all rows with a text and a language."""

    def count(batches):
        for batch in batches:
            languages = batch.column(0).dictionary_encode()
            codes, names = languages.indices.to_numpy(), languages.dictionary
            for row, data, offsets in text_blocks(_framed(batch.column(1))):
                grams, rows = _grams(data, offsets)
                keys, counts = np.unique(codes[row + rows].astype(np.uint64) << np.uint64(32) | grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array((keys >> np.uint64(32)).astype(np.int64))), pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts)],
                    names=["language", "gram", "n"])

    known = docs.select(docs[language_column].alias("language"), docs[text_column].alias("text")).where("language is not null and text is not null")
    grams = known.mapInArrow(count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    grams = grams.persist()
    totals = {r["language"]: r["n"] for r in grams.groupBy("language").agg(F.sum("n").alias("n")).collect()}
    languages = tuple(sorted(totals))
    slots, filled = [], []
    for number, language in enumerate(languages):
        bit = number % MASK_BITS
        if not bit:
            slots.append(np.zeros(1 << SLOT_BITS, np.uint64))
        regular = grams.where((F.col("language") == language) & (F.col("n") >= min_share * totals[language])).select("gram").toArrow()
        for at in _slots(regular["gram"].to_numpy()):
            slots[-1][at] |= np.uint64(1 << bit)
        filled.append(np.mean(slots[-1] >> np.uint64(bit) & np.uint64(1)))
    grams.unpersist()
    # The narrowest type that has a bit for each language; every worker holds a copy.
    slots = tuple(x.astype(np.min_scalar_type(int(x.max()))) for x in slots)
    return LanguageFilters(languages, slots, np.array(filled) ** len(SEEDS))


def identify_languages(docs: DataFrame, filters: LanguageFilters, columns: Sequence[str] = ("doc_id",),
                       text_column: str = "text") -> DataFrame:
    """``columns``, ``language`` and ``score`` (0 to 1: the share of the text's n-grams that
    the language's filter holds) for every row. A null text or one without a letter is
    ``und`` with score 0. On equal hits the first language by name wins."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(filters)

    def begin():
        languages, slots, false_share = shared.value
        names = np.array([*languages, UNKNOWN], object)

        def identify(texts):
            chosen, scores = [], []
            for _, data, offsets in text_blocks(_framed(texts)):
                grams, rows = _grams(data, offsets)
                places = _slots(grams)
                masks = [np.bitwise_and.reduce([table[at] for at in places]) for table in slots]
                n = np.maximum(np.bincount(rows, minlength=len(offsets) - 1), 1)
                hits = np.array([np.bincount(rows, mask >> np.uint64(b) & np.uint64(1), len(n))
                                 for k, mask in enumerate(masks) for b in range(min(MASK_BITS, len(languages) - k * MASK_BITS))]).reshape(-1, len(n))
                share = np.clip((hits / n - false_share[:, None]) / (1 - false_share[:, None]), 0, 1)
                chosen.append(share.argmax(0) if len(languages) else np.full(len(n), -1))
                scores.append(share.max(0) if len(languages) else np.zeros(len(n)))
            return [pa.array(names[np.concatenate(chosen)], pa.string()), np.concatenate(scores)]

        return identify

    found = map_texts(docs, columns, text_column, "language string, score double, letter boolean", lambda: _with_letter(begin()))
    return found.select(*columns, F.when(F.col("letter"), F.col("language")).otherwise(UNKNOWN).alias("language"),
                        F.when(F.col("letter"), F.col("score")).otherwise(0.0).alias("score"))


def _with_letter(identify):
    """Adds whether each text has a letter of any script."""
    return lambda texts: [*identify(texts), pa.array([any(map(str.isalpha, x or "")) for x in texts.to_pylist()])]
