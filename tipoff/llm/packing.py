"""Hierarchical packing of documents into training sequences of several lengths.

Documents are routed by length to tiers of 2048, 1024, 512 and 256 tokens.
Each tier's windows are opened by its own documents, gaps in longer windows are
filled with whole documents of shorter tiers, and what no document fits is
closed by cutting one.  So all windows but the last of a task are full.  The
windows are then dealt to step groups of equal token counts.

Every task packs the rows it reads, a bounded number of tokens at a time; there
is no shuffle, and a task that runs again gives the same sequences.  Null texts
are empty: such a document is its end token alone.
"""

from __future__ import annotations

import bisect
import functools
import json
import os
import zlib
from collections import defaultdict
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tipoff.llm.arrays import text_blocks
from tipoff.llm.bpe import CACHED_PIECES, pieces, read_vocabulary
from tipoff.llm.tables import documents

TIERS = (2048, 1024, 512, 256)
END_OF_DOCUMENT = 1
GROUP_TOKENS = 32 * TIERS[0]
JOINED_PIECES = 1000
PACKED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, sequence_tokens long, step_group long")


class PieceTokenizer:
    """A tokenizer that encodes each distinct run between white space once.

    New runs are joined and encoded together.  Their ids are told apart by
    the number of words in each run, as a word's last token alone carries the
    word end.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parsed = json.loads(definition)
        self.words = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = [t["content"] for t in parsed["added_tokens"]]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[n for t, n in vocabulary.items() if t.endswith(parsed["model"]["end_of_word_suffix"])]] = True
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def count_words(self, piece: str) -> int:
        if piece.isalpha() and (piece.isascii() or (is_normalized("NFC", piece) and piece.lower().isalpha())):
            return 1
        return len(self.words.findall(piece.lower() if piece.isascii()
                                      else self.tokenizer.normalizer.normalize_str(piece)))

    def learn(self, new: list[str]) -> None:
        """Encode runs that hold no special token."""
        counts = map(self.count_words, new)
        ids = self.ids(" ".join(new))
        ends = np.concatenate(([0], np.flatnonzero(self.ends_word[ids]) + 1)) * ids.itemsize
        cuts, packed = ends[np.cumsum([0, *counts])].tolist(), ids.tobytes()
        self.known.update((piece, packed[a:b]) for piece, a, b in zip(new, cuts, cuts[1:]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text and the end-of-document token."""
        cut = [pieces(text) for text in texts]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        new = [p for p in set().union(*cut) if p not in self.known]
        plain = [p for p in new if "<" not in p or not any(s in p for s in self.specials)]
        for at in range(0, len(plain), JOINED_PIECES):
            self.learn(plain[at:at + JOINED_PIECES])
        self.known.update((p, self.ids(p).tobytes()) for p in set(new).difference(plain))
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, row)) + end, "<u4") for row in cut]


@functools.cache
def piece_tokenizer(definition: str) -> PieceTokenizer:
    """One tokenizer for each Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core
    return PieceTokenizer(definition)


def pack(lengths: list[int]) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document number, start, length) for documents of the given lengths.

    A piece of a document lies in exactly one sequence, and a sequence is as
    long as a tier, but for the last one at most.
    """
    longest = TIERS[0]
    sequences = [[(doc, start, longest)] for doc, n in enumerate(lengths)
                 for start in range(0, n - longest + 1, longest)]
    pool = sorted((n % longest, doc, n - n % longest) for doc, n in enumerate(lengths) if n % longest)
    left = sum(n for n, _, _ in pool)
    while pool:
        n, doc, start = pool.pop()
        # The tier that the document fits, or a shorter one when too little is left to fill it.
        room = min(tier for tier in TIERS if tier >= n)
        if left < room:
            room = next((tier for tier in TIERS if tier <= left), longest)
        window = []
        while True:
            taken = min(n, room)
            window.append((doc, start, taken))
            left -= taken
            room -= taken
            if taken < n:
                bisect.insort(pool, (n - taken, doc, start + taken))
            if not room or not pool:
                break
            at = bisect.bisect_right(pool, (room, len(lengths), 0))
            n, doc, start = pool.pop(max(0, at - 1))  # the longest that fits, else the shortest is cut
        sequences.append(window)
    return sequences


def step_groups(sizes: list[int]) -> list[int]:
    """Deal sequences to groups of ``GROUP_TOKENS``, the longest first so that short ones fill up."""
    groups, group, free = [0] * len(sizes), -1, 0
    for at in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        if free < sizes[at]:
            group, free = group + 1, GROUP_TOKENS
        groups[at] = group
        free -= sizes[at]
    return groups


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Pack all rows of ``docs`` (doc_id, text): one row for each piece of a document.

    ``start`` counts the document's ids before the piece and ``offset`` the
    sequence's; ``sequence_tokens`` is the sequence's length without padding.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def packed(batches):
        tokenizer = piece_tokenizer(shared.value)
        # Sequence and group numbers leave 33 bits for those of one task.
        sequence = group = TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            for block in text_blocks(batch["text"], 1 << 24):
                doc_ids = batch["doc_id"].to_numpy()[at:at + len(block)]
                at += len(block)
                ids = [row for part in text_blocks(block) for row in tokenizer.encode(part)]
                sequences = pack([len(row) for row in ids])
                sizes = [sum(n for _, _, n in window) for window in sequences]
                groups = step_groups(sizes)
                columns = defaultdict(list)
                for number, window in enumerate(sequences):
                    offset = 0
                    for doc, start, n in window:
                        for name, value in zip(PACKED_NAMES, (
                                doc_ids[doc], start, n, zlib.crc32(ids[doc][start:start + n].tobytes()),
                                len(ids[doc]), sequence + number, offset, sizes[number], group + groups[number])):
                            columns[name].append(value)
                        offset += n
                yield pd.DataFrame(columns)
                sequence += len(sequences)
                group += max(groups, default=-1) + 1

    return docs.select("doc_id", "text").mapInPandas(packed, PACKED)


PACKED_NAMES = [field.split()[0] for field in PACKED.split(", ")]


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, packed into sequences."""
    return pack_documents(documents(spark, tables_dir), read_vocabulary(spark))
