"""Near-duplicate texts by SimHash fingerprints that are linked through BK-trees.

Every bit of a text's 64-bit fingerprint is the majority vote of the hashes of its
three-word shingles.  Texts whose fingerprints differ in at most three bits are linked.

The bits are cut into five blocks.  Three differences leave two blocks untouched, so
linked fingerprints meet in one of ten shards, which are named by two blocks' bits.  A shard is
searched by BK-trees: a node's children are keyed by their distance to it, and a
search follows only edges that are within the radius of its own distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tipoff.llm.components import components
from tipoff.llm.tables import documents, stored

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 3
BLOCK_BITS = (13, 13, 13, 13, 12)
#: Fingerprints in one tree; larger shards get several, which all their members search.
TREE_SIZE = 4096
PIECE_BYTES = 1 << 20
WHITE = re.compile(rb"[\x20\x09-\x0D]")


def word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded size, each after the first with its predecessor's last two words."""
    start, last = 0, []
    while start < len(text):
        end = WHITE.search(text, start + PIECE_BYTES)
        end = end.start() if end else len(text)
        words = last + text[start:end].lower().split()
        yield words
        start, last = end, words[1 - SHINGLE_WORDS:]


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """XXH64 of every run of three words, joined by spaces; of all words if they are fewer."""
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(SHINGLE_WORDS, len(words))
    shingles = map(joined.__getitem__, map(slice, starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - size + 1)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set, from the lowest."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(0, dtype=np.int64)


def fingerprint(text: bytes | None) -> int:
    """The 64 majority bits as a signed integer; 0 for a text without a word."""
    ones, total, words = np.zeros(64, np.int64), 0, []
    for words in word_pieces(text or b""):
        if len(words) >= SHINGLE_WORDS:
            hashes = shingle_hashes(words)
            ones, total = ones + bit_counts(hashes), total + len(hashes)
    if words and not total:
        ones, total = bit_counts(shingle_hashes(words)), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column) -> Column:
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text) for text in texts], dtype="int64")

    return F.pandas_udf(of_texts, "long")(text.cast("binary"))


class BKTree:
    """Integers in a tree whose edges are Hamming distances."""

    def __init__(self, values: Iterable[int] = ()):
        self.root: tuple[int, dict] | None = None
        for value in values:
            self.add(value)

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while True:
            distance = (value ^ node[0]).bit_count()
            if distance == 0:
                return
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def near(self, value: int, radius: int) -> Iterator[int]:
        """All members within ``radius`` of ``value``."""
        todo = [self.root] if self.root else []
        while todo:
            member, children = todo.pop()
            distance = (value ^ member).bit_count()
            if distance <= radius:
                yield member
            todo += [child for edge, child in children.items() if abs(edge - distance) <= radius]


def spanning_links(members: np.ndarray, others: np.ndarray) -> list[tuple[int, int]]:
    """Links within the radius between ``members``, or between them and ``others`` if there are any.

    Of the links within a connected group only as many are given as hold it together.
    """
    group: dict[int, int] = {}

    def top(value: int) -> int:
        while (above := group.setdefault(value, value)) != value:
            group[value] = group[above]
            value = above
        return value

    links = []
    tree = BKTree(members.astype(np.uint64).tolist() if len(others) else ())
    for value in (others if len(others) else members).astype(np.uint64).tolist():
        for member in tree.near(value, RADIUS):
            a, b = top(value), top(member)
            if a != b:
                group[a] = b
                links.append((value, member))
        if not len(others):
            tree.add(value)
    return np.array(links, np.uint64).reshape(-1, 2).astype(np.int64).tolist()


def near_links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all different fingerprints of ``prints`` (fingerprint) within the radius."""
    places = np.cumsum((0, *BLOCK_BITS))
    blocks = [((1 << int(high)) - 1) ^ ((1 << int(low)) - 1) for low, high in zip(places, places[1:])]
    masks = [int(np.uint64(one | two).astype(np.int64)) for one, two in combinations(blocks, 2)]
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks])
    members = prints.select("fingerprint", F.posexplode(keys).alias("blocks", "bits"))
    shard = ["blocks", "bits"]
    shards = members.groupBy(*shard).agg(F.count("bits").alias("n")).where("n > 1")
    # A large shard is dealt into trees; every pair of them is searched by a task of its own.
    trees = F.ceil(F.col("n") / TREE_SIZE)
    dealt = members.join(shards, shard).withColumn("tree", F.pmod(F.xxhash64("fingerprint"), trees))
    other = F.explode(F.sequence(F.lit(0), trees - 1))
    pairs = (dealt.select("*", other.alias("other"))
             .withColumns({"one": F.least("tree", "other"), "two": F.greatest("tree", "other")})
             .groupBy(*shard, "one", "two")
             .agg(F.collect_list(F.when(F.col("tree") == F.col("one"), F.col("fingerprint"))).alias("members"),
                  F.collect_list(F.when((F.col("tree") == F.col("two")) & (F.col("one") < F.col("two")),
                                        F.col("fingerprint"))).alias("others"))
             .where("one = two or size(members) > 0 and size(others) > 0"))

    def linked(members: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([spanning_links(*pair) for pair in zip(members, others)])

    links = pairs.select(F.explode(F.pandas_udf(linked, "array<array<long>>")("members", "others")).alias("link"))
    return links.select(F.col("link")[0].alias("a"), F.col("link")[1].alias("b"))


def linked_groups(docs: DataFrame) -> DataFrame:
    """The ``fingerprint`` of every row of ``docs`` (doc_id, text) and the smallest doc_id it is linked to.

    Links reach on over other rows.  A null text counts as empty; texts without a word have the
    fingerprint 0 and are linked like any other.  Repeated rows are kept, and a null doc_id
    is the smallest of a group only if the group has no other.  Other columns are ignored.
    """
    rows = stored(docs.select("doc_id", fingerprints(F.col("text")).alias("fingerprint")), "fingerprints")
    different = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "different-fingerprints")
    joined = components(near_links(different))
    grouped = different.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    return (rows.join(grouped.join(smallest, "group").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint in hex and group of linked texts of every document."""
    return linked_groups(documents(spark, tables_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
