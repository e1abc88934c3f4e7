"""Token ids as Arrow stream files of equal-length sequences.

Documents in ascending id order form one long run of tokens. It is cut into shards, and each
shard into sequences of a fixed length, stored as fixed-size lists together with a mask of
real tokens and a mask of document ends. Every batch but a file's last holds the same number
of sequences, so sequence ``i`` of a memory-mapped file is found by arithmetic and read
without a copy.

A task writes its shard under a new name and reports it as a row of the manifest. The
manifest lists exactly one complete file for each shard, so repeated or lost tasks do no harm.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarterdeck.llm.arrays import text_blocks, word_bounds
from quarterdeck.llm.documents import PART_BYTES, tokenizer_file

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
CACHED_WORDS = 600_000  # words whose ids a task remembers before it starts anew

_CAPITAL = np.zeros(256, bool)
_CAPITAL[0x41:0x5B] = True
_OTHER = np.ones(256, np.uint8)  # bytes that are neither ASCII letters nor white space
_OTHER[[*range(0x41, 0x5B), *range(0x61, 0x7B), 0x20, *range(0x09, 0x0E)]] = 0


def _plain_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes with all words of ASCII letters in small letters, the words' ends without a full
    stop or comma after such letters, and which words had one. Other letters may carry marks
    that the library keeps together with what follows, so their words stay as they are."""
    others = np.add.reduceat(_OTHER[data], starts, dtype=np.int32) if len(starts) else np.zeros(0, np.int32)
    last = data[ends - 1]
    closed = (others == 1) & ((last == 0x2E) | (last == 0x2C)) & (ends - starts > 1)
    capitals = np.flatnonzero(_CAPITAL[data])
    letters = others == closed
    data = data.copy()
    data[capitals[letters[np.searchsorted(starts, capitals, "right") - 1]]] |= 0x20
    return data, ends - closed, closed


class WordTokenizer:
    """Ids of whole texts by a vocabulary whose tokens never span white space. Each distinct
    word goes through the tokenizers library once; closing punctuation is a word of its own."""

    def __init__(self, vocabulary: bytes):
        self.library = Tokenizer.from_str(vocabulary.decode())
        self.known: dict[str, bytes] = {}

    def _look_up(self, words: list[str]) -> list[bytes]:
        missing = [w for w in dict.fromkeys(words) if w not in self.known]
        if len(self.known) + len(missing) > CACHED_WORDS:
            self.known.clear()
            missing = list(dict.fromkeys(words))
        for at in range(0, len(missing), 10_000):
            some = missing[at:at + 10_000]
            for word, found in zip(some, self.library.encode_batch_fast(some, add_special_tokens=False)):
                self.known[word] = array("i", found.ids).tobytes()
        return [self.known[w] for w in words]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by ``end_id``, and the texts' offsets in them."""
        ids, offsets = [], [np.zeros(1, np.int64)]
        for _, data, rows in text_blocks(texts, 1 << 30):
            starts, ends, words = word_bounds(data, rows)
            plain, ends, closed = _plain_words(data, starts, ends)
            # Words and the gaps between them alternate; gaps are dropped after coding.
            cuts = np.empty(2 * len(starts) + 1, np.int64)
            cuts[0:-1:2], cuts[1::2], cuts[-1] = starts, ends, len(data)
            runs = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(plain))
            coded = runs.take(pa.array(np.arange(0, len(cuts) - 1, 2))).dictionary_encode()
            known = self._look_up([*coded.dictionary.to_pylist(), ".", ","]) + [np.array([end_id], np.int32).tobytes()]
            sizes = np.array([len(x) // 4 for x in known], np.int64)
            lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), np.frombuffer(b"".join(known), np.int32))
            # A word's full stop or comma follows it, then the end of its text.
            closed = np.flatnonzero(closed)
            stops = len(known) - 3 + (data[ends[closed]] == 0x2C)
            codes = np.insert(coded.indices.to_numpy(), np.r_[closed + 1, words[1:]], np.r_[stops, np.full(len(rows) - 1, len(known) - 1)])
            total = np.r_[0, np.cumsum(sizes[codes])]
            ids.append(lists.take(pa.array(codes)).flatten().to_numpy())
            offsets.append(total[words[1:] + np.searchsorted(closed, words[1:]) + np.arange(1, len(rows))] + offsets[-1][-1])
        return np.concatenate(ids) if ids else np.zeros(0, np.int32), np.concatenate(offsets)


@lru_cache(maxsize=1)
def tokenizer(vocabulary: bytes) -> WordTokenizer:
    """The vocabulary's tokenizer, kept by a worker for its later tasks."""
    # A task has one core; threads of its own would only take turns on it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(vocabulary)


class _Shard:
    """Writes one shard's token run as fixed-size sequences."""

    def __init__(self, folder: str, length: int, width: pa.DataType, ids: pa.DataType):
        self.place, base = fs.FileSystem.from_uri(folder)
        self.place.create_dir(base, recursive=True)
        self.name = f"shard-{uuid.uuid4().hex}.arrows"
        self.length, self.tokens, self.n_tokens, self.width = length, [], 0, width
        self.schema = pa.schema([("input_ids", pa.list_(width, length)), ("mask", pa.list_(pa.bool_(), length)),
                                 ("ends", pa.list_(pa.bool_(), length)), ("ended", pa.list_(ids))])
        self.file = self.place.open_output_stream(f"{base}/{self.name}")
        self.writer = pa.ipc.new_stream(self.file, self.schema)
        self.held = 0

    def add(self, tokens: np.ndarray, ends: np.ndarray, documents: pa.Array) -> None:
        self.tokens.append((tokens.astype(self.width.to_pandas_dtype()), ends, documents))
        self.held += len(tokens)
        self.n_tokens += len(tokens)
        if self.held >= self.length * BATCH_SEQUENCES:
            self._flush(self.held // (self.length * BATCH_SEQUENCES) * BATCH_SEQUENCES)

    def _flush(self, sequences: int) -> None:
        shift = np.cumsum([0] + [len(t) for t, _, _ in self.tokens])
        tokens = np.concatenate([t for t, _, _ in self.tokens])
        ends = np.concatenate([e + s for (_, e, _), s in zip(self.tokens, shift)])
        documents = pa.concat_arrays([d for _, _, d in self.tokens])
        size = sequences * self.length
        cut = int(np.searchsorted(ends, size))
        self.tokens = [(tokens[size:], ends[cut:] - size, documents.slice(cut))]
        full = np.zeros(size, tokens.dtype)
        full[:min(size, len(tokens))] = tokens[:size]
        real, last = np.arange(size) < len(tokens), np.zeros(size, bool)
        last[ends[:cut]] = True
        per_row = np.searchsorted(ends[:cut], np.arange(sequences + 1) * self.length).astype(np.int32)
        table = pa.Table.from_arrays(
            [*(pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (full, real, last)),
             pa.ListArray.from_arrays(per_row, documents.slice(0, cut))], schema=self.schema)
        self.writer.write_table(table, max_chunksize=BATCH_SEQUENCES)
        self.held = max(0, len(tokens) - size)

    def close(self) -> None:
        if self.held:
            self._flush(-(-self.held // self.length))
        self.writer.close()
        self.file.close()


def write_sequences(docs: DataFrame, folder: str, vocabulary_file: str | None = None, end_id: int = 2,
                    length: int = SEQUENCE_LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text, close it with ``end_id`` and write all tokens in ascending
    order of ``id_column`` to files in ``folder``, a new folder that all executors reach.

    Returns the stored manifest: ``shard``, ``file`` and ``n_tokens``. Null and empty texts
    have only the end id. Rows with equal ids stand side by side; null ids come first. No
    rows give an empty manifest.
    """
    vocabulary = tokenizer_file(TOKENIZER, vocabulary_file)
    spark = docs.sparkSession
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}"

    def write(batches):
        words = tokenizer(vocabulary)
        width = pa.uint16() if words.library.get_vocab_size() <= 1 << 16 else pa.int32()
        shard = None
        for batch in batches:
            for row, _, rows in text_blocks(batch.column(1), PART_BYTES):
                n = len(rows) - 1
                ids, offsets = words.encode(batch.column(1).slice(row, n), end_id)
                shard = shard or _Shard(folder, length, width, batch.column(0).type)
                shard.add(ids, offsets[1:] - 1, batch.column(0).slice(row, n))
        if shard:
            shard.close()
            yield pa.RecordBatch.from_pydict({"file": [shard.name], "n_tokens": [shard.n_tokens]})

    ordered = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    shards = ordered.mapInArrow(write, "file string, n_tokens long").withColumn("shard", F.spark_partition_id())
    shards.select("shard", "file", "n_tokens").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def open_sequences(path: str) -> pa.Table:
    """A local file's sequences, memory-mapped: slices and rows are views of the file."""
    return pa.ipc.open_stream(pa.memory_map(path)).read_all()


def read_documents(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """Documents of the files in ``folder``: ``doc_id``, ``start`` (tokens of all documents
    before it), ``n_tokens`` with the end id, and ``ids_crc32``, the CRC-32 of its ids as
    little-endian unsigned 32-bit integers."""
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}"
    manifest = spark.read.parquet(f"{folder}/manifest")
    # One row for each file, so this window stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches):
        place, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with place.open_input_file(f"{base}/{name}") as file:
                    size, check = 0, 0
                    for part in pa.ipc.open_stream(file):
                        real = part.column("mask").flatten().to_numpy(zero_copy_only=False)
                        tokens = part.column("input_ids").flatten().to_numpy()[real].astype("<u4")
                        ends = np.flatnonzero(part.column("ends").flatten().to_numpy(zero_copy_only=False)) + 1
                        rows, at = [], 0
                        for end in ends.tolist():
                            check, size = zlib.crc32(tokens[at:end], check), size + end - at
                            rows.append((start, size, check))
                            start, size, check, at = start + size, 0, 0, end
                        check, size = zlib.crc32(tokens[at:], check), size + len(tokens) - at
                        columns = np.array(rows, np.int64).reshape(-1, 3).T
                        yield pa.RecordBatch.from_arrays([part.column("ended").flatten(), *map(pa.array, columns)],
                                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # A stated number of partitions is kept, so files are read side by side however small their list is.
    files = placed.select("file", "start").repartition(max(manifest.count(), 1))
    return files.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
