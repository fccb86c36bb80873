"""Near-duplicate texts by order MinHash and banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often
it came before.  A sketch keeps the three labelled shingles with the smallest
hashes in the order of the text, so texts share it when much the same shingles
stand in much the same order.  Two texts that share one of 16 sketches are
aligned: the similarity is the number of shingles that match in order, within
the band that the threshold leaves open, over the number of different ones.

At a similarity of 0.8 a pair shares no sketch once in 100,000 times.  Texts of
fewer than five words have one shingle, all their words; those without a word,
null included, are near to no other.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.arrays import Block, Runs, mix, text_blocks
from tipoff.llm.components import components
from tipoff.llm.tables import documents, stored

SHINGLE_WORDS = 5
SKETCHES = 16
MINIMA = 3
SIMILARITY = 0.8
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Near texts have at most this share of both texts' shingles in one of them only.
DIFFERENT = (1 - SIMILARITY) / (1 + SIMILARITY)
ROUNDING = 1e-6


def labelled_shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles with their occurrence numbers, in text order, and their text numbers."""
    words: Runs = block.words(fold_case=True)
    counts = block.per_text(words.doc)
    place = np.arange(len(words.doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - place
    begins = (left >= SHINGLE_WORDS) | (place == 0)
    shingle = np.zeros(len(words.doc), np.uint64)
    for k in range(SHINGLE_WORDS - 1, -1, -1):
        ahead = np.roll(words.hash, -k)
        ahead[left <= k] = 0
        shingle = mix(shingle + ahead)
    shingle, doc = shingle[begins], words.doc[begins]
    own = mix(shingle + mix(doc.astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    new = np.concatenate(([True], own[order][1:] != own[order][:-1]))[:len(own)]
    times = np.empty(len(own), np.int64)
    runs = np.flatnonzero(new)
    times[order] = np.arange(len(own)) - np.repeat(runs, np.diff(np.append(runs, len(own))))
    return mix(shingle + times.astype(np.uint64)), doc


def sketch_block(texts: list[str]) -> list[np.ndarray | None]:
    """The sketches of each text, None for texts without a word."""
    labelled, doc = labelled_shingles(Block(texts))
    found, first, sizes = np.unique(doc, return_index=True, return_counts=True)
    out: list[np.ndarray | None] = [None] * len(texts)
    if not len(found):
        return out
    keys = np.zeros((len(found), SKETCHES), np.uint64)
    for sketch in range(SKETCHES):
        values = mix(labelled ^ mix(np.array([sketch + 1], np.uint64)))
        places = np.empty((MINIMA, len(found)), np.int64)
        for k in range(MINIMA):
            least = np.minimum.reduceat(values, first)
            at = np.flatnonzero(values == np.repeat(least, sizes))
            places[k] = at[np.searchsorted(at, first)]
            values[places[k]] = NONE
        # A text with fewer shingles repeats one of them, as its copies do.
        places.sort(0)
        for k in range(MINIMA):
            keys[:, sketch] = mix(keys[:, sketch] + labelled[places[k]])
    for number, row in zip(found, keys.view(np.int64)):
        out[number] = row
    return out


def aligned(left: np.ndarray, right: np.ndarray) -> float:
    """Shingles that match in order over all different ones; 0 where the threshold is out of reach."""
    total = len(left) + len(right)
    needed = SIMILARITY * total / (1 + SIMILARITY) - ROUNDING
    if min(len(left), len(right)) < needed:
        return 0.0
    _, at, to = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    to = to[np.argsort(at)]
    at = np.sort(at)
    # An alignment that reaches the threshold leaves at most so many shingles unmatched.
    near = np.abs(at - to) <= total - 2 * needed + 1
    to = to[near]
    if len(to) < needed:
        return 0.0
    if (np.diff(to) > 0).all():
        matched = len(to)
    else:  # the longest increasing run of places
        ends: list[int] = []
        for place in to.tolist():
            k = bisect_left(ends, place)
            ends[k:k + 1] = [place]
        matched = len(ends)
    return matched / (total - matched)


def compared(left: pd.Series, right: pd.Series) -> pd.DataFrame:
    """Compare pairs of a central text and another.

    ``similar`` tells whether they reach the threshold, ``size`` counts the right text's
    shingles, and ``differs`` has the shingles that only one of the two has.  ``reordered``
    marks texts that have enough in common, but in another order.  A text near to the right
    one, where one of them has too little in common with the centre, differs from the centre
    in at least ``fewest`` of the same shingles.
    """
    rows = []
    for at in range(0, len(left), 64):
        texts = [*left[at:at + 64], *right[at:at + 64]]
        labelled, doc = labelled_shingles(Block(texts))
        parts = np.split(labelled, np.searchsorted(doc, np.arange(1, len(texts))))
        half = len(texts) // 2
        for a, b in zip(parts[:half], parts[half:]):
            similar = aligned(a, b) >= SIMILARITY
            differs = np.setxor1d(a, b, assume_unique=True)
            allowed = DIFFERENT * (len(a) + len(b))
            near = len(differs) <= allowed + ROUNDING
            fewest = (len(differs) * (1 - DIFFERENT) if near else len(differs) - allowed) / 2
            rows.append((similar, differs.view(np.int64), len(b), near and not similar, fewest - ROUNDING))
    return pd.DataFrame(rows, columns=["similar", "differs", "size", "reordered", "fewest"])


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of row numbers with what ``compared`` says of the texts of b and a."""
    a = texts.select(F.col("row").alias("a"), F.col("text").alias("right"))
    b = texts.select(F.col("row").alias("b"), F.col("text").alias("left"))
    fields = "similar boolean, differs array<long>, size int, reordered boolean, fewest double"
    return stored(pairs.join(a, "a").join(b, "b").select("a", "b", F.pandas_udf(compared, fields)("left", "right")
                                                         .alias("c")).select("a", "b", "c.*"), "compared")


def open_pairs(stars: DataFrame, component: DataFrame) -> DataFrame:
    """Pairs around the same centre that may be similar though they are in different components.

    ``stars`` are the centres' comparisons.  Two near texts differ from each other in few
    shingles, so where they differ from their centre in many, most of these are the same.
    Each text's differences are put in order, the rarest first.  From the first one that a
    pair shares, both texts must have as many left as the pair has to share; only rare
    differences leave that many, so few pairs meet.
    """
    centres = (stars.groupBy("b").agg(F.count("a").alias("n"), F.min("similar").alias("all_similar"))
               .where("n > 1 and not all_similar").select("b"))
    around = stored(stars.join(centres, "b").join(component.withColumnRenamed("node", "a"), "a", "left")
                    .withColumn("component", F.coalesce("component", "a"))
                    .withColumn("apart", F.size("differs")), "around-centres")
    text = ["b", "a", "component", "size", "apart", "fewest"]
    shingle = around.select(*text, F.explode("differs").alias("shingle"))
    shared = (shingle.groupBy("b", "shingle")
              .agg(F.count("a").alias("n"), (F.min("component") < F.max("component")).alias("mixed")).where("n > 1"))
    ordered = (shingle.join(shared, ["b", "shingle"]).groupBy(*text)
               .agg(F.sort_array(F.collect_list(F.struct("n", "shingle", "mixed"))).alias("shared")))
    rare = stored(ordered.select(*text, F.size("shared").alias("all"), F.posexplode("shared").alias("place", "s"))
                  .withColumn("left", F.col("all") - F.col("place")).where("s.mixed and left >= fewest")
                  .select("b", "s.shingle", "a", "component", "size", "apart", "left"), "rare-differences")
    other = [F.col(c).alias(f"{c}2") for c in ("a", "component", "size", "apart", "left")]
    needed = (F.col("apart") + F.col("apart2") - DIFFERENT * (F.col("size") + F.col("size2"))) / 2 - ROUNDING
    alike = (rare.join(rare.select("b", "shingle", *other), ["b", "shingle"])
             .where("a > a2 and component <> component2").where(F.least("left", "left2") >= needed))
    moved = (around.where("reordered").select("b", "a", "component", "size")
             .join(around.select("b", *other[:3]), "b").where("component <> component2")
             .where(F.least("size", "size2") >= SIMILARITY * F.greatest("size", "size2") - ROUNDING))
    return (alike.select("a", "a2").union(moved.select(F.greatest("a", "a2"), F.least("a", "a2")))
            .select("a", F.col("a2").alias("b")).distinct())


def numbered(docs: DataFrame) -> DataFrame:
    """Store the rows of ``docs`` as ``doc``, each with a ``row`` number of its own, its text's digest and sketches."""
    def sketched(texts: pd.Series) -> pd.Series:
        return pd.Series([row for block in text_blocks(texts) for row in sketch_block(block)])

    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"),
                              F.sha2("text", 256).alias("digest"),
                              F.pandas_udf(sketched, "array<long>")("text").alias("sketches")), "sketches")


def first_rows(rows: DataFrame) -> DataFrame:
    """The first row of the class of every text with a word: columns digest, first (no_id, doc_id, row).

    A class is a connected group of near texts.  Its first row has the smallest
    doc_id, null coming last, and of several such rows the smallest number.

    Equal texts are taken together first.  Within a sketch's bucket every text
    is aligned with a central one, which joins large groups of copies at a
    linear cost.  Texts still in different classes are then aligned with
    each other where the first comparison leaves it possible that they are near.
    """
    doc_id = F.col("doc.doc_id")
    first = F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), "row")
    different = stored(rows.where("sketches is not null").groupBy("digest")
                       .agg(F.min_by("sketches", "row").alias("sketches"), F.min("row").alias("a"),
                            F.min(first).alias("first")), "different-texts")
    texts = rows.select("row", F.col("doc.text").alias("text"))
    members = different.select("a", F.posexplode("sketches").alias("sketch", "key"))
    filled = members.groupBy("sketch", "key").agg(F.count("a").alias("n")).where("n > 1")
    buckets = stored(members.join(filled, ["sketch", "key"]), "buckets")
    # The text with the most company in its buckets is the likeliest to be near to all the others.
    central = buckets.groupBy("a").agg(F.sum("n").alias("company"))
    ranked = buckets.join(central, "a").select("sketch", "key", "a", F.struct("company", (-F.col("a")).alias("last")).alias("rank"))
    centres = ranked.groupBy("sketch", "key").agg((-F.max("rank")["last"]).alias("b"))
    stars = compare(buckets.join(centres, ["sketch", "key"]).where("a <> b").select("a", "b").distinct(), texts)
    links = stars.where("similar").select("a", "b")
    joined = components(links)
    more = compare(stored(open_pairs(stars, joined), "open-pairs"), texts).where("similar").select("a", "b")
    if not more.isEmpty():
        joined = components(links.union(more))

    grouped = different.join(joined, F.col("a") == F.col("node"), "left").select(
        "digest", "first", F.coalesce("component", "a").alias("class"))
    return (grouped.select("digest", "class")
            .join(grouped.groupBy("class").agg(F.min("first").alias("first")), "class").select("digest", "first"))


def classes(docs: DataFrame) -> DataFrame:
    """Class of every row of ``docs`` (doc_id, text), named by its smallest doc_id: columns doc_id, class_id."""
    rows = numbered(docs.select("doc_id", "text"))
    return (rows.select("doc.doc_id", F.when(F.col("sketches").isNotNull(), F.col("digest")).alias("digest"))
            .join(first_rows(rows), "digest", "left")
            .select("doc_id", F.coalesce("first.doc_id", "doc_id").alias("class_id")))


def keep_first(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a word, and the first row of every class."""
    rows = numbered(docs)
    copies = rows.select("row", "digest").join(first_rows(rows), "digest").where("row <> first.row").select("row")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return classes(documents(spark, tables_dir))
