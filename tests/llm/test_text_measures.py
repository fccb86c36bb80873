"""Quality rules, language-model scores and the line field against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tipoff.llm import line_quality, pitman_yor, quality_rules
from tipoff.llm.characters import CODE_POINTS, SYMBOLS, grams, learn_alphabet

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Made up for the tests, with the odd cases among them.
TEXTS = [None, "", " \n\t ", "one", "a b c a b c\na b c a b c\n\na b c a b c", "Über Größe 中文 😀 " * 30, "x" * 70_000,
         "menu | home | $$$ #1\nmenu | home | $$$ #1", *(f"The cat {k} sat on the mat and purred at dog {k % 3}." * 4
                                                        for k in range(40))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, ("en", "de", None)[k % 3], k) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words long")


def measured(text):
    text = text or ""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {k + i for k, w in enumerate(windows) if times[w] > 1 for i in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_measures(docs):
    rows = quality_rules.judge(docs, ["doc_id"]).select("doc_id", "verdict.*").collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        want = measured(TEXTS[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)


def test_kept_rows_keep_their_columns(docs):
    good = quality_rules.keep_good(docs)
    assert good.schema == docs.schema
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


@pytest.mark.parametrize("variant", ["", " {}"])
def test_copies_do_not_shut_out_other_texts(spark, variant):
    """Made-up texts: most rows are copies, or near copies, of the first one."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("aeinrst"), 3)) for _ in range(100)]
    texts = [" ".join(rng.choice(words, 150)) for _ in range(312)]
    rows = [(text, "de" if k < 12 else "en") for k, text in enumerate(texts)]
    rows += [(texts[0] + variant.format(words[k]), "de") for k in range(40)]
    table = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    assert quality_rules.keep_good(table).where("lang = 'de'").count() == 52


def test_rare_characters_are_told_apart(spark):
    """Made-up texts: more common characters than the alphabet holds, and a few rare ones."""
    common = " ".join(chr(0x4E00 + k) * 2 for k in range(SYMBOLS))
    alphabet = learn_alphabet(spark.createDataFrame([(common,), ("é è ж",)], "text string"))
    texts = ["é", "è", "ж", "éè", "èé", "\a", "\U0001F600", "\U0010FFFF", chr(0x4E00), chr(0x4E00 + SYMBOLS - 1)]
    spelled = [grams([text], alphabet) for text in texts]
    assert len({tuple(g.code) for g in spelled}) == len(texts)
    # Each text's own characters, its word end and its text end.
    assert [g.characters().sum() for g in spelled] == [len(text) + 2 for text in texts]
    together = grams(texts, alphabet)
    assert all((together.code[together.doc == k] == g.code).all() for k, g in enumerate(spelled))


def test_kneser_ney_sums_to_one():
    rng = np.random.default_rng(1)
    codes, n = np.unique(rng.integers(0, 8, (500, 4)) @ (1 << np.array([18, 12, 6, 0])), return_counts=True)
    model = quality_rules.kneser_ney(codes, n)
    for context in (codes[0] >> 6, (9 << 12) + (3 << 6) + 2):
        assert math.isclose(model.prob((context << 6) + np.arange(SYMBOLS)).sum(), 1, abs_tol=1e-9)


def test_language_model_scores(docs):
    rows = pitman_yor.score(docs, F.col("doc_id") % 5 == 0).collect()
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [[*WORDS.findall((t or "").translate(fold)), None] for t in TEXTS]
    counts = Counter(w for k, words in enumerate(tokens) if k % 5 for w in words)
    total = sum(counts.values())
    assert len(rows) == len(TEXTS)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0 and math.isfinite(r.score)
    # The base gives each unknown word the share of all of them.  Spelled evenly, they share it: a letter
    # is one of those of the training texts, and any other one of all code points.
    held_out = [r for r in rows if r.held_out and r.doc_id > 8]
    letters = {c for k, text in enumerate(TEXTS) if k % 5 for c in (text or "")}
    spelled = sum(-math.log10(len(letters) + 2) - (c not in letters) * math.log10(CODE_POINTS)
                  for r in held_out for w in tokens[r.doc_id] if w and w not in counts for c in w + " ")
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + spelled


def test_word_probabilities_add_up_to_one_at_most():
    counts = np.array([7.0, 2.0, 1.0])
    words = pitman_yor.WordRestaurant(10, 3, 1, 0.5, np.arange(3), counts)
    known, unknown = np.array([0.1, 0.05, 0.05]), np.full(800, 0.001)
    total = words.mix(counts, known).sum() + words.mix(np.zeros(800), unknown).sum()
    assert 0.95 < total <= 1


def test_language_model_without_training_rows(docs):
    rows = pitman_yor.score(docs.limit(3), F.lit(True)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in rows)


def test_words_are_scored_by_the_words_before_them(spark):
    """Made-up texts: in training, each word has one successor; the two held-out texts hold the same words."""
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("aeinrst"), 4)) for _ in range(40)]
    chain = [" ".join(words[(k + i) % 40] for i in range(20)) for k in range(40)]
    mixed = " ".join(rng.permutation(chain[0].split()))
    table = spark.createDataFrame(list(enumerate([chain[0], mixed, *chain])), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in pitman_yor.score(table, F.col("doc_id") < 2).collect()}
    assert scores[0] > scores[1] + 15
    assert math.isclose(scores[0], scores[2], rel_tol=1e-9)


def test_table_counts_follow_their_distribution():
    """Seating many customers one by one gives the same mean number of tables."""
    rng = np.random.default_rng(3)
    n, pull, discount, runs = 300, 2.0, 0.5, 3000
    tables = np.ones(runs)
    for seated in range(1, n):
        tables += rng.random(runs) * (seated - discount * tables + pull) < pull
    sampled = pitman_yor.sample_tables(np.full(runs, float(n)), np.full(runs, pull), discount, rng)
    assert abs(sampled.mean() / tables.mean() - 1) < 0.05


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    doc = np.array([0, 0, 0, 2, 3, 3])
    unary, links = rng.normal(size=6), rng.normal(size=(2, 2))
    got = line_quality.Chains(doc).marginals(unary, links)
    for k in np.unique(doc):
        own = np.flatnonzero(doc == k)
        weights = {}
        for code in range(2 ** len(own)):
            y = [code >> i & 1 for i in range(len(own))]
            weights[tuple(y)] = math.exp(sum(u for u, v in zip(unary[own], y) if v)
                                         + sum(links[a, b] for a, b in zip(y, y[1:])))
        for i, line in enumerate(own):
            assert math.isclose(got[line], sum(w for y, w in weights.items() if y[i]) / sum(weights.values()))


def test_line_field_learns_bad_lines(spark):
    """Made-up prose and made-up menus, a fifth of them held out."""
    rng = np.random.default_rng(4)
    words = "river stone light morning walked slowly under green trees while people talked".split()
    rows = []
    for k in range(200):
        lines = [" ".join(rng.choice(words, 9)).capitalize() + "." for _ in range(6)]
        if k % 2:
            lines[1:5] = [" | ".join(rng.choice(words, 7)) + " |" for _ in range(4)]
        rows.append((k, "\n".join(lines), 1 - k % 2))
    table = spark.createDataFrame([*rows, (999, None, None), (998, "", 1)], "doc_id long, text string, quality int")
    field = line_quality.train(table, table.where("doc_id % 5 <> 0").select("doc_id", "quality"))
    scored = {r.doc_id: r.s for r in table.select("doc_id", line_quality.quality(F.col("text"), spark, field).alias("s"))
              .collect()}
    assert all((scored[k] >= 0.7) == (q == 1) for k, _, q in rows)
    assert scored[999] == scored[998] == 0
