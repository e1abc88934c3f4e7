"""Counts over the words, lines and symbols of whole texts."""

from __future__ import annotations

import numpy as np

from quarterdeck.llm.arrays import BYTE_VALUES, mixed, prefix_hashes, span_hashes, word_bounds

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def earlier_equal(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its row has an equal one before it, and whether it has one at all."""
    order = np.argsort(mixed(keys + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), kind="stable")
    same = (keys[order][1:] == keys[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    before, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return before, twice


class TextStats:
    """Words and lines of one block of texts, with the counts that quality rules use."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.rows = data, offsets, len(offsets) - 1
        self.starts, self.ends, self.words = word_bounds(data, offsets)
        self.prefix = prefix_hashes(BYTE_VALUES[data])
        self.hashes = span_hashes(self.prefix, self.starts, self.ends)
        self.n_words = np.diff(self.words)
        self.word_row = np.repeat(np.arange(self.rows), self.n_words)
        newline = data == 0x0A
        begins = np.union1d(offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(newline) + 1)
        self.line_starts = begins[begins < len(data)]
        self.line_row = np.searchsorted(offsets, self.line_starts, "right") - 1
        ends = np.r_[self.line_starts[1:], len(data)]
        self.line_ends = np.where(ends > self.line_starts, ends - newline[ends - 1], ends) if len(data) else ends
        self.line_words = np.diff(np.searchsorted(self.starts, np.r_[self.line_starts, len(data)]))

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Sum of byte flags over each text."""
        return np.diff(np.r_[0, np.cumsum(flags)][self.offsets])

    def per_line(self, flags: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(flags)]
        return total[self.line_ends] - total[self.line_starts]

    def word_chars(self) -> np.ndarray:
        """Code points inside words; every white-space byte is one code point outside."""
        return self.per_row((self.data & 0xC0) != 0x80) - (np.diff(self.offsets) - self._word_bytes())

    def _word_bytes(self) -> np.ndarray:
        return np.bincount(self.word_row, self.ends - self.starts, self.rows).astype(np.int64)

    def symbols(self) -> np.ndarray:
        return _SYMBOL[self.data]

    def repeated_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        lines = span_hashes(self.prefix, self.line_starts, self.line_ends)
        return earlier_equal(lines, self.line_row)[0] & (self.line_words > 0)

    def repeated_words(self, width: int = 3) -> np.ndarray:
        """Words inside a window of ``width`` words that their text holds twice or more."""
        covered = np.zeros(len(self.hashes) + 1, np.int64)
        if len(self.hashes) >= width:
            at = np.arange(len(self.hashes) - width + 1)
            at = at[self.word_row[at] == self.word_row[at + width - 1]]
            twice = at[earlier_equal(span_hashes(prefix_hashes(self.hashes), at, at + width), self.word_row[at])[1]]
            np.add.at(covered, twice, 1)
            np.add.at(covered, twice + width, -1)
        return np.cumsum(covered[:-1]) > 0
