"""Byte-pair encoding by longest matches with backtracking, and decoding by an offset table.

The longest vocabulary entries at all places of a word come from one pass of
an Aho-Corasick automaton.  A sequence of tokens is what the merge rules
give exactly when every two neighbours stay apart under those rules, so the
encoder takes the longest match that agrees with the token before it, tries
its shorter prefixes next, and steps back when none agrees.  Whether two
tokens agree is kept in a table that fills as pairs occur.

The tokenizer file is one with word ends: text is composed (NFC), lower-cased
and cut into letters, single digits and other signs; white space is dropped.
Null texts are empty.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import unicodedata

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.tables import documents

VOCABULARY_FILE = "word_bpe_49k.json"
CACHED_PIECES = 1_000_000
#: Stands for a token's word-end suffix; no byte's letter is a line feed.
WORD_END = "\n"
#: White space as the tokenizer file's patterns mean it; str.split() also splits at U+001C to U+001F.
WHITE = re.compile("[ \t-\r\x85\xa0  -     　]+")
SEPARATORS = re.compile("[\x1c-\x1f]")


def pieces(text: str) -> list[str]:
    """The runs between white space; no token spans two of them."""
    return [p for p in WHITE.split(text) if p] if SEPARATORS.search(text) else text.split()


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself where printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + k) for k, b in enumerate(others)}


class Encoder:
    """Encodes single pieces of text; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: dict):
        model = definition["model"]
        suffix = re.compile(re.escape(model["end_of_word_suffix"]) + r"\Z")
        self.ids = {suffix.sub(WORD_END, token): number for token, number in model["vocab"].items()}
        self.ranks = {tuple(suffix.sub(WORD_END, part) for part in pair): rank
                      for rank, pair in enumerate(model["merges"])}
        self.letters = byte_letters()
        patterns = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]
        self.words = regex.compile(patterns["Regex"])
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.agreed: dict[tuple[str, str], bool] = {}
        # Entries that the merge rules never produce can't occur in an encoding.
        self.tokens = {t for t in self.ids if t not in self.special and self.merged(self.symbols(t)) == [t]}
        self.automaton = ahocorasick.Automaton()
        for token in self.tokens:
            self.automaton.add_word(token, (len(token) - 1, token))
        self.automaton.make_automaton()
        #: Each token's longest proper prefix that is a token.
        self.shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in self.tokens), None)
                        for t in self.tokens}
        self.packed = {t: int(number).to_bytes(4, "little") for t, number in self.ids.items()}

    def symbols(self, text: str) -> list[str]:
        """The letters of a token or word, the last one joined with the word end if there is one."""
        return [*text[:-2], text[-2:]] if text.endswith(WORD_END) else list(text)

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merge rules in their order, as their definition says."""
        while len(symbols) > 1:
            ranks = [self.ranks.get(pair, len(self.ranks)) for pair in zip(symbols, symbols[1:])]
            at = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[at] == len(self.ranks):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols

    def agree(self, left: str, right: str) -> bool:
        """Whether the merge rules leave the two tokens apart."""
        known = self.agreed.get((left, right))
        if known is None:
            if len(self.agreed) >= CACHED_PIECES:
                self.agreed.clear()
            known = self.merged(self.symbols(left) + self.symbols(right)) == [left, right]
            self.agreed[left, right] = known
        return known

    def encode_word(self, word: str) -> list[str]:
        """Tokens of one word that carries its word end."""
        if word in self.tokens:
            return [word]
        # Of the matches that begin at one place the longest ends last and stays.
        longest = {end - before: token for end, (before, token) in self.automaton.iter(word)}
        tokens, at, token, dead = [], 0, longest[0], set()
        while at < len(word):
            while token and (at + len(token) in dead or (tokens and not self.agree(tokens[-1], token))):
                token = self.shorter[token]
            if token:
                tokens.append(token)
                at += len(token)
                token = longest.get(at)
            else:
                dead.add(at)
                token = tokens.pop()
                at -= len(token)
        return tokens

    def encode(self, piece: str) -> bytes:
        """Ids of a piece without white space."""
        if "<" in piece and self.specials.search(piece):
            return b"".join(int(self.special[part]).to_bytes(4, "little") if part in self.special
                            else self.encode(part) for part in self.specials.split(piece))
        if not piece.isascii():
            # Letters are lowered one by one, so a final sigma is like any other.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
        found = []
        for word in self.words.findall(piece.lower()):
            letters = word if word.isascii() and word.isprintable() else "".join(
                map(self.letters.__getitem__, word.encode()))
            found += self.encode_word(letters + WORD_END)
        return b"".join(map(self.packed.__getitem__, found))


class PieceCache(dict):
    """Ids of pieces seen so far; it starts afresh when it is full."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = ids = self.encode(piece)
        return ids


class Decoder:
    """All tokens in one array, each with a space after it, and the place where each begins."""

    def __init__(self, definition: dict):
        entries = definition["model"]["vocab"] | {t["content"]: t["id"] for t in definition["added_tokens"]}
        texts = [b""] * (max(entries.values()) + 1)
        for token, number in entries.items():
            texts[number] = token.encode() + b" "
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the ids: their tokens with a space between two."""
        start, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        shift = start - (np.cumsum(sizes) - sizes)
        return self.bytes[np.arange(sizes.sum()) + np.repeat(shift, sizes)][:-1].tobytes()


@functools.cache
def codec(definition: str) -> tuple[PieceCache, Decoder]:
    """One encoder with its cache and one decoder for each Python process."""
    parsed = json.loads(definition)
    return PieceCache(Encoder(parsed).encode), Decoder(parsed)


def encode_text(text: str | None, cache: PieceCache) -> np.ndarray:
    return np.frombuffer(b"".join(map(cache.__getitem__, pieces(text or ""))), "<u4")


def read_vocabulary(spark: SparkSession, folder: str | None = None) -> str:
    """The tokenizer file's text; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add a struct column ``tokens``: the ids, their number, and digests of ids and decoded text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(texts: pd.Series) -> pd.DataFrame:
        cache, decoder = codec(shared.value)
        rows = []
        for text in texts:
            ids = encode_text(text, cache)
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                         hashlib.sha256(decoder.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.withColumn("tokens", F.pandas_udf(encoded, fields)("text"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return round_trip(docs, read_vocabulary(spark)).select("doc_id", "tokens.*")
