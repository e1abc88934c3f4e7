"""SentencePiece encoding and decoding of whole documents.

A merge-type model's encoding is found without replaying all merges of a text. From left to
right, the longest piece at each position is tried (an Aho-Corasick automaton finds it). A
piece may follow another only if re-merging the two together gives the same two again. When
no piece fits, the position is marked as failed and the previous piece is shortened.

No piece joins a letter to a following space, so a text falls apart before each run of
spaces, and around line ends if no piece holds one. Each distinct part of a batch is encoded once.
"""

from __future__ import annotations

import codecs
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from quarterdeck.llm.arrays import BLOCK_BYTES, row_runs, text_blocks
from quarterdeck.llm.documents import map_texts, tokenizer_file

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space
CACHED_PARTS = 200_000  # parts and pairs a task remembers before it starts anew
DECODED_IDS = 1 << 18  # ids decoded at a time; a longer document is decoded alone

# Decoding gives one replacement character for each byte that is not UTF-8.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceEncoder:
    """Encoder of one merge-type (BPE) SentencePiece model."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.id_of = {library.id_to_piece(i): i for i in ids
                      if not (library.is_control(i) or library.is_byte(i) or library.is_unknown(i))}
        self.byte_id = {int(library.id_to_piece(i)[1:-1], 16): i for i in ids if library.is_byte(i)}
        self.unknown = library.unk_id()
        self.rank = {piece: -library.get_score(i) for piece, i in self.id_of.items()}
        self.id_bytes = {piece: np.int32(i).tobytes() for piece, i in self.id_of.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.id_of:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.reach = max(map(len, self.id_of))
        # The longest piece that each beginning of a piece begins with.
        self.begun = {"": ""}
        for begin in sorted({piece[:n] for piece in self.id_of for n in range(1, len(piece) + 1)}):
            self.begun[begin] = begin if begin in self.id_of else self.begun[begin[:-1]]
        self.lines_apart = not any("\n" in piece for piece in self.id_of)
        self._good: set[tuple[str, str]] = set()
        self._bad: set[tuple[str, str]] = set()
        self._parts: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Merge characters by the model's rule: best-ranked pair first, leftmost on ties."""
        parts, rank, never = list(text), self.rank, float("inf")
        while len(parts) > 1:
            ranks = [rank.get(a + b, never) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == never:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left``: merging both anew leaves the border."""
        pair = (left, right)
        if pair in self._good:
            return True
        if pair in self._bad:
            return False
        good = self.merged(left + right) == [left, right]
        known = self._good if good else self._bad
        if len(known) > CACHED_PARTS:
            known.clear()
        known.add(pair)
        return good

    def pieces(self, text: str) -> list[str]:
        """Pieces of a text whose spaces are written as ``SPACE``."""
        # Often the longest piece at each position is right all the way.
        out = [piece for _, piece in self.automaton.iter_long(text)]
        if "".join(out) != text:
            out = []
        elif self._good.issuperset(zip(out, out[1:])):
            return out
        for right in range(1, len(out)):
            if not self.fits(out[right - 1], out[right]):
                del out[right:]
                break
        size, at, reach = len(text), sum(map(len, out)), self.reach
        failed = bytearray(size + 1)
        begun, good, node = self.begun, self._good, self.automaton.longest_prefix
        piece = None  # tried last at this position
        while at < size:
            if piece is None:
                # A character with which no piece starts stands alone.
                piece = begun[text[at:at + node(text[at:at + reach])]] or text[at]
            else:
                piece = begun[piece[:-1]]
            while piece and (failed[at + len(piece)] or (out and (out[-1], piece) not in good and not self.fits(out[-1], piece))):
                piece = begun[piece[:-1]]
            if piece:
                out.append(piece)
                at, piece = at + len(piece), None
            elif out:
                failed[at] = 1
                piece = out.pop()
                at -= len(piece)
            else:
                raise ValueError("the model cannot encode this text")
        return out

    def part_ids(self, part: str) -> bytes:
        """Ids of a part of a text, as the bytes of 32-bit integers."""
        known = self._parts.get(part)
        if known is None:
            pieces = self.pieces(part.replace(" ", SPACE))
            try:
                known = b"".join([self.id_bytes[piece] for piece in pieces])
            except KeyError:  # characters outside the vocabulary are written as bytes
                known = b"".join(self.id_bytes.get(piece) or np.array([self.byte_id.get(b, self.unknown) for b in piece.encode()], np.int32).tobytes()
                                 for piece in pieces)
            if len(part) < 64:
                if len(self._parts) > CACHED_PARTS:
                    self._parts.clear()
                self._parts[part] = known
        return known

    def encode(self, texts: pa.Array) -> pa.Array:
        """List of ids for each text; null and empty texts have none."""
        texts = pa.array([f" {x.replace(SPACE, ' ')}" if x else "" for x in texts.to_pylist()], pa.large_string())
        lists = [pa.array([], pa.list_(pa.int32()))]
        for _, data, offsets in text_blocks(texts, 1 << 30):
            space = data == 0x20
            begins = space.copy()
            begins[1:] &= ~space[:-1]
            if self.lines_apart:
                line = data == 0x0A
                begins |= line
                begins[1:] |= line[:-1]
            begins[offsets[:-1][np.diff(offsets) > 0]] = True
            starts = np.r_[np.flatnonzero(begins), len(data)]
            parts = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
            coded = parts.dictionary_encode()
            known = [self.part_ids(x) for x in coded.dictionary.to_pylist()]
            sizes = np.array([len(x) // 4 for x in known], np.int64)
            ids = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), np.frombuffer(b"".join(known), np.int32))
            codes = coded.indices.to_numpy()
            ends = np.r_[0, np.cumsum(sizes[codes])]
            lists.append(pa.ListArray.from_arrays(ends[np.searchsorted(starts, offsets)].astype(np.int32), ids.take(coded.indices).flatten()))
        return pa.concat_arrays(lists)


class PieceDecoder:
    """Decoder of a SentencePiece model: the bytes that each id stands for."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)

        def surface(i: int) -> bytes:
            if library.is_unknown(i):
                return " ⁇ ".encode()
            if library.is_control(i):
                return b""
            piece = library.id_to_piece(i)
            return bytes([int(piece[1:-1], 16)]) if library.is_byte(i) else piece.replace(SPACE, " ").encode()

        self.surface = pa.array([surface(i) for i in range(library.get_piece_size())], pa.large_binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Text of each list of ids, without the space that encoding puts in front."""
        ids = ids.fill_null([]) if ids.null_count else ids
        bounds = ids.offsets.to_numpy()
        taken = self.surface.take(ids.values.slice(bounds[0], bounds[-1] - bounds[0]))
        _, offsets, body = taken.buffers()
        ends = np.frombuffer(offsets, np.int64)[bounds - bounds[0]] if len(taken) else np.zeros(len(bounds), np.int64)
        view = memoryview(body or b"")
        texts = (str(view[a:b], "utf-8", "each_byte") for a, b in zip(ends[:-1], ends[1:]))
        return pa.array([x[1:] if x[:1] == " " else x for x in texts], pa.string())


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """The model's encoder, kept by a worker for its later tasks."""
    return PieceEncoder(model)


@lru_cache(maxsize=1)
def decoder(model: bytes) -> PieceDecoder:
    """The model's decoder, kept by a worker for its later tasks."""
    return PieceDecoder(model)


def encode_pieces(docs: DataFrame, model_file: str | None = None, id_column: str = "doc_id",
                  text_column: str = "text", with_decoded: bool = False) -> DataFrame:
    """``id_column`` and ``ids`` (array of int): every whole text as the model encodes it,
    without begin or end ids. Each row is encoded on its own, so repeated rows stay; a null
    or empty text has an empty list. ``with_decoded`` adds the text that the ids stand for
    (``decoded``) in the same step, which takes half the workers of a decoding after it."""
    model = tokenizer_file(MODEL, model_file)

    def begin():
        def encode(texts):
            ids = encoder(model).encode(texts)
            return [ids, decoder(model).decode(ids)] if with_decoded else [ids]
        return encode

    return map_texts(docs, [id_column], text_column, "ids array<int>" + (", decoded string" if with_decoded else ""), begin, BLOCK_BYTES)


def decode_pieces(encoded: DataFrame, model_file: str | None = None, ids_column: str = "ids") -> DataFrame:
    """All columns of ``encoded`` and ``decoded``, the text of its ids; no ids give an empty text."""
    model = tokenizer_file(MODEL, model_file)
    if "decoded" in encoded.columns:
        encoded = encoded.drop("decoded")
    place = encoded.columns.index(ids_column)

    def run(batches):
        for batch in batches:
            for row, end in row_runs(batch.column(place).offsets.to_numpy(), DECODED_IDS):
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([*part.columns, decoder(model).decode(part.column(place))],
                                                 names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
