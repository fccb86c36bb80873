"""Texts as numpy arrays: words, lines and their hashes without a Python loop per word.

A word is a maximal run of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_CHARS = 1 << 20


def text_blocks(texts, limit: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Split a sequence of texts into lists of about ``limit`` characters.

    Null becomes the empty text.  A longer text forms a list of its own, so
    memory is bounded by the larger of the limit and the longest text.
    """
    block, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers so that every input bit moves half of the output bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def is_white(points: np.ndarray) -> np.ndarray:
    return (points == 32) | ((points >= 9) & (points <= 13))


@dataclass
class Runs:
    """Consecutive runs of characters: bounds in the joined text, the text's number and a hash."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


class Block:
    """Several texts joined by line feeds, as one array of code points."""

    def __init__(self, texts: list[str]):
        self.count = len(texts)
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.points = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)
        self.ends = np.cumsum(self.lengths + 1) - 1
        self.starts = self.ends - self.lengths
        self.white = is_white(self.points)

    def _runs(self, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> Runs:
        """Hash each run from its characters and their places in it."""
        sizes = end - start
        first = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum(), dtype=np.int64) - np.repeat(first, sizes)
        points = self.points[place + np.repeat(start, sizes)].astype(np.uint64)
        if fold_case:
            points[(points >= 65) & (points <= 90)] += np.uint64(32)
        values = mix(points + (place.astype(np.uint64) << np.uint64(21)) + np.uint64(1))
        sums = np.zeros(len(start), np.uint64)
        some = sizes > 0
        if some.any():
            sums[some] = np.add.reduceat(values, first[some])
        return Runs(start, end, np.searchsorted(self.ends, start), sums)

    def words(self, fold_case: bool = False) -> Runs:
        """All words; ``fold_case`` hashes A-Z as a-z."""
        edges = np.diff(np.concatenate(([True], self.white)).astype(np.int8))
        return self._runs(np.flatnonzero(edges == -1), np.flatnonzero(edges == 1), fold_case)

    def lines(self) -> Runs:
        """All lines, empty ones included: the pieces between line feeds."""
        end = np.flatnonzero(self.points == 10)
        return self._runs(np.concatenate(([0], end[:-1] + 1)), end)

    def repeats(self, words: Runs) -> np.ndarray:
        """True for words in a three-word window that occurs at least twice in their text."""
        repeated = np.zeros(len(words.doc), bool)
        if len(words.doc) < 3:
            return repeated
        whole = words.doc[2:] == words.doc[:-2]
        window = mix(words.hash[:-2] + mix(words.hash[1:-1] + mix(
            words.hash[2:] + mix(words.doc[2:].astype(np.uint64)))))[whole]
        order = np.argsort(window)
        same = window[order][1:] == window[order][:-1]
        found = np.flatnonzero(whole)[np.union1d(order[1:][same], order[:-1][same])]
        for k in range(3):
            repeated[found + k] = True
        return repeated

    def seen_before(self, runs: Runs) -> np.ndarray:
        """True for runs that equal an earlier one of the same text."""
        _, first = np.unique(mix(runs.hash + mix(runs.doc.astype(np.uint64))), return_index=True)
        again = np.ones(len(runs.doc), bool)
        again[first] = False
        return again

    def worded_lines(self, words: Runs) -> Runs:
        """The lines that hold a word."""
        lines = self.lines()
        some = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.end)
        return Runs(lines.start[some], lines.end[some], lines.doc[some], lines.hash[some])

    def per_text(self, doc: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Count or sum per text."""
        return np.bincount(doc, weights, minlength=self.count)
