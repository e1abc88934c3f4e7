"""Running a function over whole texts, one Arrow batch at a time."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quarterdeck.llm.arrays import text_blocks

# Bytes of text a task hands to Python code at once; a longer text is handled alone.
PART_BYTES = 8 << 20


def tokenizer_file(name: str, path: str | None = None) -> bytes:
    """Content of a vocabulary file: ``path``, or ``name`` in the folder TOKENIZER_DIR names.
    It is read once here and travels with the job, so executors need no such folder."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def map_texts(docs: DataFrame, columns: Sequence[str], text: str, result: str,
              begin: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]], part_bytes: int = PART_BYTES) -> DataFrame:
    """``columns`` of ``docs`` followed by new columns computed from ``text``.

    ``result`` is the DDL of the new columns. ``begin`` runs once in each task and returns
    the function that turns an array of texts, about ``part_bytes`` long, into one array for
    each new column. Other columns of ``docs`` are not read, so their names cannot clash.
    """
    added = StructType.fromDDL(result)
    schema = StructType([docs.schema[c] for c in columns] + added.fields)

    def run(batches):
        compute = begin()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for row, _, offsets in text_blocks(texts, part_bytes):
                n = len(offsets) - 1
                kept = [batch.column(i).slice(row, n) for i in range(len(columns))]
                new = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(texts.slice(row, n))]
                yield pa.RecordBatch.from_arrays(kept + new, names=schema.names)

    source = docs.select(*[docs[c] for c in columns], docs[text].alias("_text"))
    return source.mapInArrow(run, schema)
