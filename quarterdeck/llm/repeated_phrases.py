"""Removal of passages that an earlier text already holds, with Aho-Corasick automata.

Recurring passages are confirmed within the stretches that can hold them (see ``repeats``) and
compiled into automata, one for each shard of anchors. All stretches of the shard are streamed
through its automaton in order of their place, which locates every later occurrence.
"""

from __future__ import annotations

from collections import Counter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.arrays import word_bounds, word_hashes
from quarterdeck.llm.repeats import by_anchor, covered, edge_texts, recurring_places, shared_runs, with_removals

WORDS = 20
GRAM = 6
SHARD_BYTES = 2 << 20


class _Letters(dict):
    """Gives each distinct word a character, so that an automaton's step is a word."""

    def __missing__(self, word: bytes) -> str:
        code = len(self) + 1
        letter = self[word] = chr(code + 0x800 if code >= 0xD800 else code)  # no surrogates
        return letter


def _later_windows(words: int):
    def search(batches):
        letters, met = _Letters(), set()
        for table, more in by_anchor(batches, SHARD_BYTES):
            texts = ["".join([letters[w] for w in body.split()]) for body in table["body"].to_pylist()]
            counts = Counter(text[i:i + words] for text in texts for i in range(len(text) - words + 1))
            passages = [x for x, n in counts.items() if n > 1 or x in met]
            rows, firsts = [], []
            if passages:
                automaton = ahocorasick.Automaton()
                for passage in passages:
                    automaton.add_word(passage, passage)
                automaton.make_automaton()
                # Rows come in order of their place, so a passage met before is a repetition.
                for row, (text, first) in enumerate(zip(texts, table["first"].to_pylist())):
                    for end, passage in automaton.iter(text):
                        if passage in met:
                            rows.append(row)
                            firsts.append(first + end - words + 1)
                        else:
                            met.add(passage)
                ids = pa.concat_arrays(table["id"].take(pa.array(rows, pa.int64())).chunks or [pa.array([], table["id"].type)])
                yield pa.RecordBatch.from_arrays([ids, pa.array(firsts, pa.int32()), pa.array([1] * len(rows), pa.int32())], names=["id", "first", "windows"])
            if more:  # the anchor goes on in the next shard
                met.update(counts)
            else:
                letters, met = _Letters(), set()
    return search


def remove_repeated_phrases(docs: DataFrame, words: int = WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word covered by a window of ``words`` words whose sequence starts earlier too:
    in a row with a smaller id, or before it in the same text.

    Returns for each row its id, ``n_words``, ``n_removed`` and ``kept``, the remaining words with
    one space between them, as bytes. A null text has no words. Ids name documents: rows that
    share an id lose the union of their repeated places, and equal ones are not each other's copy.
    """
    def elements(data, offsets):
        starts, ends, rows = word_bounds(data, offsets)
        return word_hashes(data, starts, ends), rows

    def body(data, firsts, windows):
        text = data.tobytes().split()
        return [b" ".join(text[a:a + n - 1 + words]) for a, n in zip(firsts.tolist(), windows.tolist())]

    def cut(data, firsts, windows):
        text = data.tobytes().split()
        if not len(firsts):
            return len(text), 0, b" ".join(text)
        gone = covered(len(text), firsts, windows + words - 1)
        return len(text), int(np.count_nonzero(gone)), b" ".join([w for w, g in zip(text, gone.tolist()) if not g])

    runs = shared_runs(docs, id_column, text_column, elements, words, min(GRAM, words))
    id_type = docs.schema[id_column].dataType.simpleString()
    edges = edge_texts(docs, id_column, text_column, runs, body).repartition("anchor").sortWithinPartitions("anchor", "id", "first")
    partial = edges.mapInArrow(_later_windows(words), f"id {id_type}, first int, windows int")
    whole = recurring_places(docs, id_column, text_column, runs, elements, words).where(~F.col("place").eqNullSafe(F.col("earliest")))
    return with_removals(docs, id_column, text_column, whole.select("place.id", "place.first", "windows").union(partial),
                         "n_words long, n_removed long, kept binary", cut)
