"""Anchored runs: a sparse index of every fixed-length window in a corpus.

To find windows (of words or bytes) that occur more than once without shuffling one row for
each window, every window is represented by the least hash among its shorter grams, its
anchor. Equal windows have equal anchors at equal distances. Neighbouring windows mostly
share their anchor, so a text gives one row for each *run* of windows with one anchor, about
a hundredth of its bytes. A window can only recur where its anchor does, and a whole run that
recurs needs no look at its text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quarterdeck.llm.arrays import mixed, prefix_hashes, sliding_min, span_hashes

_POSITION_BITS = np.uint64(27)


class Runs(NamedTuple):
    """Runs of windows with one anchor. Positions count elements of the whole block."""

    row: np.ndarray  # row in the block
    first: np.ndarray  # start of the run's first window
    count: np.ndarray  # number of windows, each starting one element after the other
    anchor: np.ndarray  # hash of the anchor gram
    lead: np.ndarray  # elements from the first window's start to the anchor
    whole: np.ndarray  # hash of all elements the run covers


def anchored_runs(values: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> Runs:
    """Runs of all windows of ``window`` elements that lie inside one row.

    ``values`` holds 64-bit element hashes and ``offsets`` each row's range in them. Of equal
    least grams in a window the last one counts, which depends on the window's content alone.
    """
    none = np.zeros(0, np.int64)
    lengths = np.diff(offsets)
    if not len(values) or lengths.max() < window:
        return Runs(none, none, none, none.astype(np.uint64), none, none.astype(np.uint64))
    prefix = prefix_hashes(values)
    at = np.arange(len(values) - gram + 1)
    grams = span_hashes(prefix, at, at + gram)
    last = (np.uint64(1) << _POSITION_BITS) - np.uint64(1)
    least = sliding_min((grams & ~last) | (last - at.astype(np.uint64)), window - gram + 1)
    # Only windows that end inside their row count.
    starts = np.repeat(offsets[:-1], np.maximum(lengths - window + 1, 0))
    counts = np.maximum(lengths - window + 1, 0)
    starts = starts + np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
    anchor_at = (last - (least[starts] & last)).astype(np.int64)
    change = np.flatnonzero(np.r_[True, (anchor_at[1:] != anchor_at[:-1]) | (starts[1:] != starts[:-1] + 1)])
    first, count = starts[change], np.diff(np.r_[change, len(starts)])
    anchor = anchor_at[change]
    row = np.searchsorted(offsets, first, "right") - 1
    whole = span_hashes(prefix, first, first + count - 1 + window)
    return Runs(row, first, count, mixed(grams[anchor] + np.uint64(1)), anchor - first, whole)
