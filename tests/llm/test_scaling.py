"""Steps that keep the work on large corpora small give the same results as plain ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from quarterdeck.llm import decontamination, pieces


def test_words_beside_line_ends_are_encoded_alone(monkeypatch):
    """Words are made up; one that stands before a line end is no new word."""
    model = pieces.tokenizer_file(pieces.MODEL)
    encoder, seen = pieces.PieceEncoder(model), []
    plain = encoder.pieces
    monkeypatch.setattr(encoder, "pieces", lambda text: seen.append(text) or plain(text))
    texts = ["Ndreea elleque\n\n  Ndreea\nelleque \n", "\nanatwhha", "a\n", "\n", "thtihash € \n 漢字漢"]
    library = SentencePieceProcessor(model_proto=model)
    assert encoder.encode(pa.array(texts)).to_pylist() == [library.encode(x) for x in texts]
    assert all(x == "\n" or "\n" not in x for x in seen)


@pytest.mark.parametrize("size", [1, 5000])
def test_group_sums_take_few_rows_at_a_time(size):
    random = np.random.default_rng(3)
    rows, at = random.integers(0, 9, (50, 4)).astype(np.float32), random.integers(0, 50, 3 * size)
    begin = np.unique(np.r_[0, random.integers(0, size, size // 3)])  # the last group is a large one
    assert np.array_equal(decontamination.group_sums(rows, at, begin), np.add.reduceat(rows[at], begin))
