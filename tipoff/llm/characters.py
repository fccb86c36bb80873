"""Character n-grams of whole texts and back-off models over them.

Texts are read as words: every word is spelled out and closed by a word end,
and the text is closed by a text end.  A-Z count as a-z.  The alphabet holds
the collection's most frequent characters; any other is spelled by the octal digits of
its code point, the last of them marked, so no two characters are mistaken for each other.  With
64 symbols and n-grams of four, a model has at most 64 ** 4 (16.8 million)
entries however large the collection is, which bounds every table that is
sent to the driver or broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.arrays import is_white, text_blocks

ORDER = 4
BITS = 6
SYMBOLS = 1 << BITS
PAD, TEXT_END, WORD_END, FIRST_DIGIT = range(4)
LAST_DIGIT = FIRST_DIGIT + 8
FIRST_LETTER = LAST_DIGIT + 8
#: In an alphabet, the mark of characters that are spelled by digits.
OTHER = 255
CODE_POINTS = 0x110000


def mask(order: int) -> int:
    """Bits of the last ``order`` symbols of an n-gram."""
    return (1 << (BITS * order)) - 1


def learn_alphabet(texts: DataFrame) -> np.ndarray:
    """Symbol of every code point, learnt from all rows of the column ``text``."""
    def count(batches):
        total = np.zeros(CODE_POINTS, np.int64)
        for batch in batches:
            for block in text_blocks(batch["text"]):
                points = np.frombuffer("".join(block).encode("utf-32-le"), np.uint32)
                total[:0x110000] += np.bincount(points, minlength=CODE_POINTS)
        total[97:123] += total[65:91]
        total[65:91] = 0
        points = np.flatnonzero(total)
        points = points[~is_white(points)]
        yield pd.DataFrame({"point": points, "n": total[points]})

    top = (texts.select("text").mapInPandas(count, "point int, n long")
           .groupBy("point").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "point").limit(SYMBOLS - FIRST_LETTER).collect())
    table = np.full(CODE_POINTS, OTHER, np.uint8)
    table[[9, 10, 11, 12, 13, 32]] = WORD_END
    for symbol, row in enumerate(top, FIRST_LETTER):
        table[row["point"]] = symbol
    table[65:91] = table[97:123]
    return table


@dataclass
class Grams:
    """The n-gram that ends at each symbol, and the number of the symbol's text."""

    code: np.ndarray
    doc: np.ndarray

    def characters(self) -> np.ndarray:
        """True where a character ends: all symbols but the digits before a last one."""
        symbol = self.code & mask(1)
        return (symbol < FIRST_DIGIT) | (symbol >= LAST_DIGIT)


def spell_others(symbols: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each ``OTHER`` by the digits of its code point; also returns the old place of every new symbol."""
    others = np.flatnonzero(symbols == OTHER)
    sizes = np.ones(len(symbols), np.int64)
    for bits in range(3, 21, 3):
        sizes[others] += points[others] >> bits > 0
    at = np.repeat(np.arange(len(symbols)), sizes)
    left = np.cumsum(sizes)[at] - np.arange(len(at)) - 1
    digits = (points[at] >> (3 * left).astype(np.uint32) & 7) + np.where(left > 0, FIRST_DIGIT, LAST_DIGIT)
    return np.where(symbols[at] == OTHER, digits, symbols[at]), at


def grams(texts: list[str], alphabet: np.ndarray) -> Grams:
    """N-grams of every symbol of the texts; padding stands before each text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    # After each text: its last word's end, the text end, and the next text's padding.
    gap = ORDER + 1
    joined = " " * (ORDER - 1) + "".join(f"{t}{' ' * gap}" for t in texts)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    symbols = alphabet[points]
    text_end = ORDER - 1 + np.cumsum(lengths + gap) - gap + 1
    white = symbols == WORD_END
    keep = ~white
    keep[1:] |= ~white[:-1]
    symbols[:ORDER - 1] = PAD
    keep[:ORDER - 1] = True
    for k in range(gap - 1):
        symbols[text_end + k] = PAD if k else TEXT_END
        keep[text_end + k] = True
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), lengths + gap)
    doc = np.concatenate((np.zeros(ORDER - 1, np.int32), doc))[keep]
    symbols = symbols[keep]
    if (symbols == OTHER).any():
        symbols, at = spell_others(symbols, points[keep])
        doc = doc[at]
    symbols = symbols.astype(np.int32)
    code = symbols[ORDER - 1:].copy()
    for back in range(1, ORDER):
        code |= symbols[ORDER - 1 - back:len(symbols) - back] << (BITS * back)
    scored = symbols[ORDER - 1:] != PAD
    return Grams(code[scored], doc[ORDER - 1:][scored])


def count_grams(texts: DataFrame, alphabet: np.ndarray) -> DataFrame:
    """How often each n-gram occurs in all rows of ``text``: columns code, n.

    Each task adds up its own rows first, so at most 64 ** 4 rows leave a task.
    """
    shared = texts.sparkSession.sparkContext.broadcast(alphabet)

    def count(batches):
        total = np.zeros(1 << (BITS * ORDER), np.uint32)
        for batch in batches:
            for block in text_blocks(batch["text"], 1 << 22):
                found, n = np.unique(grams(block, shared.value).code, return_counts=True)
                total[found] += n.astype(np.uint32)
        codes = np.flatnonzero(total)
        for at in range(0, len(codes), 1 << 18):
            part = codes[at:at + (1 << 18)]
            yield pd.DataFrame({"code": part.astype(np.int32), "n": total[part].astype(np.int64)})

    return (texts.select("text").mapInPandas(count, "code int, n long")
            .groupBy("code").agg(F.sum("n").alias("n")))


@dataclass
class BackoffModel:
    """Probabilities in sorted arrays, one pair for each n-gram length from 1 on.

    ``keys[i]`` are the known n-grams of length i + 1 and ``probs[i]`` their
    probabilities; an unknown n-gram takes that of its shorter one, times
    the weight of its context in ``contexts[i]`` and ``weights[i]``.
    """

    keys: list[np.ndarray]
    probs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]

    def prob(self, code: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of each n-gram's last symbol after the symbols before it."""
        if order == 0:
            return np.full(len(code), 1 / SYMBOLS)
        if not len(self.keys[order - 1]):
            return self.prob(code & mask(order - 1), order - 1)
        at, known = look_up(self.keys[order - 1], code)
        out = self.probs[order - 1][at].astype(np.float64)
        if not known.all():
            rest = code[~known]
            at, seen = look_up(self.contexts[order - 1], rest >> BITS)
            weight = np.where(seen, self.weights[order - 1][at], 1.0)
            out[~known] = weight * self.prob(rest & mask(order - 1), order - 1)
        return out


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted values in a sorted, non-empty array, and whether they are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted
