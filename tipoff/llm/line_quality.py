"""Text quality from a linear-chain conditional random field over lines.

Every line is good or bad, judged by its own features, those of its neighbours
and the labels beside it.  Forward and backward passes give the probability
of each line being good; their mean, weighted by line length, is turned into the
probability that a reader would call the whole text good.

The field is fitted on a bounded sample of labelled texts: at most
``TRAINING_TEXTS``, chosen by a hash of their id.  In training all lines take their text's
label.  Only the text itself is read for a score.  A text without any
word, null included, scores 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.arrays import Block, text_blocks
from tipoff.llm.tables import documents, in_fold
from tipoff.session import read_table

TRAINING_TEXTS = 3000
FOLDS, HELD_OUT_FOLD = 4, 2
GOOD = 0.7
STEPS = 200
RATE = 0.1
DECAY = 1e-4


def line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, text numbers and lengths of all lines with a word."""
    words = block.words()
    lines = block.worded_lines(words)
    if not len(lines.doc):
        return np.zeros((0, 0)), lines.doc, lines.end
    size = (lines.end - lines.start).astype(float)
    p = block.points
    bounds = np.stack((lines.start, lines.end), 1).ravel()

    def share(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))[bounds].reshape(-1, 2)
        return (total[:, 1] - total[:, 0]) / size

    low = np.minimum(p, 127)
    upper = (low >= 65) & (low <= 90)
    letter = upper | ((low >= 97) & (low <= 122)) | (p > 127)
    digit = (low >= 48) & (low <= 57)
    mark = np.isin(low, [ord(c) for c in ".,;:?'\"-()"])
    first = np.searchsorted(words.start, lines.start)
    count = np.searchsorted(words.start, lines.end) - first
    repeated = np.concatenate(([0], np.cumsum(block.repeats(words))))
    own = np.stack([
        np.sqrt(share(upper)), np.sqrt(share(~(letter | digit | mark | block.white))), np.sqrt(share(digit)),
        np.sqrt(share(mark)), np.log1p(size) / 5, np.log1p(size / count) / 3, block.seen_before(lines),
        (repeated[first + count] - repeated[first]) / count], 1)
    own = np.concatenate((own, own ** 2), 1)
    edge = np.flatnonzero(np.diff(lines.doc)) + 1
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[np.concatenate(([0], edge))] = 0
    after[np.concatenate((edge - 1, [len(own) - 1]))] = 0
    return np.concatenate((np.ones((len(own), 1)), own, before, after), 1), lines.doc, size


class Chains:
    """Sequences of lines, one for each text, walked side by side."""

    def __init__(self, doc: np.ndarray):
        _, self.first, sizes = np.unique(doc, return_index=True, return_counts=True)
        order = np.argsort(-sizes, kind="stable")
        self.by_size, self.sizes = self.first[order], sizes[order]
        self.last = self.first + sizes - 1
        longest = int(sizes.max(initial=0))
        self.alive = np.searchsorted(-self.sizes, -np.arange(longest), side="left")

    def passes(self, unary: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward log sums by line and label; ``unary`` speaks for label 1."""
        forward = np.stack((np.zeros(len(unary)), unary), 1)
        backward = np.zeros((len(unary), 2))
        for step, n in enumerate(self.alive[1:], 1):
            at = self.by_size[:n] + step
            before = forward[at - 1]
            forward[at] += np.logaddexp(before[:, :1] + links[0], before[:, 1:] + links[1])
        for step in range(len(self.alive) - 1, 0, -1):
            at = self.by_size[:self.alive[step]] + step
            after = backward[at].copy()
            after[:, 1] += unary[at]
            backward[at - 1] = np.logaddexp(after[:, :1] + links[:, 0], after[:, 1:] + links[:, 1])
        return forward, backward

    def marginals(self, unary: np.ndarray, links: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every line."""
        both = np.add(*self.passes(unary, links))
        return sigmoid(both[:, 1] - both[:, 0])


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass
class LineField:
    """A fitted field: feature weights, label links, and the curve from line shares to text scores."""

    weights: np.ndarray
    links: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def good_share(self, features: np.ndarray, doc: np.ndarray, size: np.ndarray, texts: int) -> np.ndarray:
        """Length-weighted mean probability of a good line; -1 for texts without lines."""
        if not len(doc):
            return np.full(texts, -1.0)
        good = Chains(doc).marginals(features @ self.weights, self.links)
        total = np.bincount(doc, size, minlength=texts)
        return np.where(total > 0, np.bincount(doc, good * size, minlength=texts) / np.maximum(total, 1), -1.0)

    def score(self, share: np.ndarray) -> np.ndarray:
        return np.where(share < 0, 0.0, sigmoid(self.slope * share + self.shift))


def climb(values: np.ndarray, gradient) -> np.ndarray:
    """Follow a gradient for ``STEPS`` steps, each scaled by the gradient's running size."""
    speed, size = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        g = gradient(values)
        speed = 0.9 * speed + 0.1 * g
        size = 0.99 * size + 0.01 * g * g
        values = values + RATE * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    return values


def fit(features: np.ndarray, doc: np.ndarray, size: np.ndarray, labels: np.ndarray) -> LineField:
    """Fit the field to texts 0, 1, ... with the given labels."""
    n, width = features.shape
    y = labels[doc].astype(float)
    chains = Chains(doc)
    inner = np.ones(n, bool)
    inner[chains.first] = False
    after = np.flatnonzero(inner)
    kept = np.zeros((2, 2))
    np.add.at(kept, (y[after - 1].astype(int), y[after].astype(int)), 1)

    def gradient(values: np.ndarray) -> np.ndarray:
        weights, links = values[:width], values[width:].reshape(2, 2)
        unary = features @ weights
        forward, backward = chains.passes(unary, links)
        whole = np.logaddexp(*(forward + backward).T)
        right = backward[after].copy()
        right[:, 1] += unary[after]
        pairs = np.exp(forward[after - 1][:, :, None] + links + right[:, None, :] - whole[after, None, None])
        good = np.exp(forward[:, 1] + backward[:, 1] - whole)
        return np.concatenate((features.T @ (y - good), (kept - pairs.sum(0)).ravel())) / n - DECAY * values

    values = climb(np.zeros(width + 4), gradient)
    field = LineField(values[:width], values[width:].reshape(2, 2))
    share = field.good_share(features, doc, size, len(labels))
    known = share >= 0
    x, t = share[known], labels[known]
    curve = climb(np.array([1.0, 0.0]), lambda v: np.array(
        [((t - sigmoid(10 * v[0] * x + 10 * v[1])) * x).mean(), (t - sigmoid(10 * v[0] * x + 10 * v[1])).mean()]))
    field.slope, field.shift = (10 * curve).tolist()
    return field


def train(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality), a bounded sample of which is read.

    Of several labels for one id the lowest counts; null labels are left out.
    Without labels every line is as likely good as bad.
    """
    sample = (labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS))

    def lines(batches):
        for batch in batches:
            labels, at = batch["quality"].to_numpy(), 0
            for texts in text_blocks(batch["text"]):
                features, doc, size = line_features(Block(texts))
                for k in np.unique(doc):
                    own = doc == k
                    yield pd.DataFrame({"quality": [labels[at + k]], "features": [features[own].tobytes()],
                                        "size": [size[own].tobytes()]})
                at += len(texts)

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality")
            .mapInPandas(lines, "quality int, features binary, size binary").toPandas())
    if not len(rows):
        return LineField(np.zeros(1), np.zeros((2, 2)), 0.0, 0.0)
    sizes = [np.frombuffer(b) for b in rows["size"]]
    doc = np.repeat(np.arange(len(rows)), [len(s) for s in sizes])
    features = np.frombuffer(b"".join(rows["features"])).reshape(len(doc), -1)
    return fit(features, doc, np.concatenate(sizes), rows["quality"].to_numpy())


def quality(text: Column, spark: SparkSession, field: LineField) -> Column:
    """Score of each text from 0 to 1."""
    shared = spark.sparkContext.broadcast(field)

    def scored(texts: pd.Series) -> pd.Series:
        parts = []
        for block in text_blocks(texts):
            features, doc, size = line_features(Block(block))
            width = len(shared.value.weights)
            parts.append(shared.value.score(shared.value.good_share(features[:, :width], doc, size, len(block))))
        return pd.Series(np.concatenate(parts))

    return F.pandas_udf(scored, "double")(text)


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels outside the held-out fold."""
    return read_table(spark, tables_dir, "labels").where(~in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD))


def keep_good(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``GOOD``.

    The field is fitted on ``labelled``, which should hold bad texts as well as good ones.
    """
    return docs.where(quality(F.col("text"), docs.sparkSession, train(labelled, labels)) >= GOOD)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and prediction for every document; a quarter of the labels is held out."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    field = train(docs, training_labels(spark, tables_dir))
    return (docs.select("doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"),
                        quality(F.col("text"), spark, field).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))
