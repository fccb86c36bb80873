"""Quality rules: length, repetition and n-gram perplexity.

A modified Kneser-Ney model of character n-grams, counted by Spark over all
texts, gives every text a perplexity.  Each language has a lower and an upper
bound, taken from the spread of its own texts: text that is far too regular
(menus, repeated phrases) or far too surprising (symbol noise, broken
encodings) is rejected, as is text that is short or repeats itself.

Null texts count as empty.  A null language forms a language of its own.
Texts are scored one by one, so repeated rows get equal results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.arrays import Block, text_blocks
from tipoff.llm.characters import (BITS, ORDER, SYMBOLS, BackoffModel, count_grams, grams,
                                   learn_alphabet, look_up, mask)
from tipoff.llm.tables import documents, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BAND_SPREADS = 6.0
#: Least distance of the bounds from the median, in log10 (a factor of 1.17): about what languages with few copies get.
LEAST_BAND = 0.07
BROADCAST_LANGUAGES = 10_000
NOISE_SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "log_perplexity double")


def kneser_ney(code: np.ndarray, n: np.ndarray) -> BackoffModel:
    """Interpolated modified Kneser-Ney probabilities from counts of the longest n-grams."""
    by_order = {ORDER: (code.astype(np.int64), n.astype(np.float64))}
    for order in range(ORDER - 1, 0, -1):
        longer = by_order[order + 1][0]
        shorter, histories = np.unique(longer & mask(order), return_counts=True)
        by_order[order] = (shorter, histories.astype(np.float64))
    model = BackoffModel([], [], [], [])
    for order in range(1, ORDER + 1):
        keys, count = by_order[order]
        contexts, of = np.unique(keys >> BITS, return_inverse=True)
        # Discounts for counts of one, two, and three or more, from how many n-grams occur 1 to 4 times.
        times = [max(1, int((count == k).sum())) for k in range(1, 5)]
        y = times[0] / (times[0] + 2 * times[1])
        discounts = np.clip([k - (k + 1) * y * times[k] / times[k - 1] for k in (1, 2, 3)], 0.1, [1, 2, 3])
        off = np.minimum(discounts[np.minimum(count, 3).astype(int) - 1], count)
        total = np.bincount(of, count, minlength=len(contexts))
        weights = np.bincount(of, off, minlength=len(contexts)) / total
        lower = model.prob(keys & mask(order - 1), order - 1)
        model.keys.append(keys)
        model.probs.append((count - off) / total[of] + weights[of] * lower)
        model.contexts.append(contexts)
        model.weights.append(weights)
    return model


def train(docs: DataFrame) -> tuple[np.ndarray, BackoffModel]:
    """Alphabet and n-gram model of all rows of ``text``."""
    alphabet = learn_alphabet(docs)
    counts = count_grams(docs, alphabet).toPandas().sort_values("code")
    return alphabet, kneser_ney(counts["code"].to_numpy(), counts["n"].to_numpy())


def measure_block(texts: list[str], alphabet: np.ndarray, model: BackoffModel) -> pd.DataFrame:
    block = Block(texts)
    words = block.words()
    lines = block.worded_lines(words)
    n_words = block.per_text(words.doc)

    noise = np.isin(block.points, [ord(c) for c in NOISE_SYMBOLS])
    n_symbols = np.add.reduceat(noise.astype(np.int64), block.starts)

    spelled = grams(texts, alphabet)
    surprise = -np.log10(model.prob(spelled.code))
    return pd.DataFrame({
        "n_words": n_words,
        "word_chars": block.per_text(words.doc, words.end - words.start).astype(np.int64),
        "n_symbols": n_symbols,
        "n_dup_lines": block.per_text(lines.doc[block.seen_before(lines)]),
        "n_repeat_words": block.per_text(words.doc[block.repeats(words)]),
        "log_perplexity": block.per_text(spelled.doc, surprise) / block.per_text(spelled.doc[spelled.characters()]),
    })


def measures(text: Column, spark: SparkSession, alphabet: np.ndarray, model: BackoffModel) -> Column:
    """A struct of word, symbol and repetition counts and the log10 perplexity per character.

    ``n_symbols`` counts noise characters, ``n_dup_lines`` lines with a word
    that equal an earlier line, and ``n_repeat_words`` the words covered by
    three-word windows that occur at least twice in the text.
    """
    shared = spark.sparkContext.broadcast((alphabet, model))

    @F.pandas_udf(MEASURES)
    def measured(texts: pd.Series) -> pd.DataFrame:
        parts = [measure_block(block, *shared.value) for block in text_blocks(texts)]
        return pd.concat(parts, ignore_index=True)

    return measured(text)


def judge(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of ``docs`` and a struct ``verdict``: the measures, ``base_failed`` and ``kept``.

    ``docs`` needs the columns text and lang; a column of its own named verdict can't be kept.  The perplexity bounds of a
    language are the median of its different texts that pass the other rules plus and
    minus ``BAND_SPREADS`` times the distance between the quartiles, or ``LEAST_BAND`` if
    that is more.  So neither copies nor many variants of one text shut out the others.
    """
    spark = docs.sparkSession
    language = F.coalesce(F.col("lang"), F.lit(""))
    measured = stored(docs.select(*columns, language.alias("_language"), F.unhex(F.sha2("text", 256)).alias("_digest"),
                                  measures(docs["text"], spark, *train(docs)).alias("verdict")), "quality-measures")
    m = F.col("verdict")
    base_failed = ((m["n_words"] < MIN_WORDS)
                   | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"]))
    different = (measured.where(~base_failed).groupBy("_language", "_digest")
                 .agg(F.min(m["log_perplexity"]).alias("log_perplexity")))
    bands = stored(different.groupBy("_language")
                   .agg(F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10000).alias("_quartiles")),
                   "perplexity-bands")
    if bands.count() <= BROADCAST_LANGUAGES:
        bands = F.broadcast(bands)
    q = F.col("_quartiles")
    inside = F.abs(m["log_perplexity"] - q[1]) <= F.greatest(BAND_SPREADS * (q[2] - q[0]), F.lit(LEAST_BAND))
    return (measured.join(bands, "_language", "left")
            .select(*columns, m.withField("base_failed", base_failed)
                    .withField("kept", ~base_failed & F.coalesce(inside, F.lit(True))).alias("verdict")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their own columns."""
    return judge(docs, docs.columns).where("verdict.kept").select(*docs.columns)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(documents(spark, tables_dir), ["doc_id"]).select("doc_id", "verdict.*")
