"""Words are taken apart before they are looked up. All texts are made up."""

from __future__ import annotations

import pyarrow as pa

from quarterdeck.llm import token_files
from quarterdeck.llm.documents import tokenizer_file


def test_spellings_of_a_word_are_looked_up_once(monkeypatch):
    words = token_files.WordTokenizer(tokenizer_file(token_files.TOKENIZER))
    asked, look_up = [], words._look_up
    monkeypatch.setattr(words, "_look_up", lambda some: asked.append(some) or look_up(some))
    texts = ["House, HOUSE. house hOuse,", "", None, "house.", " House\n"]
    ids, offsets = words.encode(pa.array(texts), 2)
    assert asked == [["house", ".", ","]]
    for text, first, end in zip(texts, offsets[:-1], offsets[1:]):
        assert ids[first:end].tolist() == words.library.encode(text or "", add_special_tokens=False).ids + [2]


def test_odd_words_have_the_library_s_ids():
    words = token_files.WordTokenizer(tokenizer_file(token_files.TOKENIZER))
    texts = [". , ., a,, A.B. É. Éa, İ. x́, 5. A5, a-b. B", ",", "Ab,", "", "Z.́ z,\x0bQ", " A. 　B,", "straße. ΑΣ, ok."]
    ids, offsets = words.encode(pa.array(texts), 2)
    for text, first, end in zip(texts, offsets[:-1], offsets[1:]):
        assert ids[first:end].tolist() == words.library.encode(text, add_special_tokens=False).ids + [2]
