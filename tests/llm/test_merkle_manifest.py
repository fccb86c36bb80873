"""The manifest against a plain tree that is built in memory."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tipoff.llm import merkle_manifest as mm

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, place string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node and every leaf's surroundings on the way to it."""
    paths = [[] for _ in nodes]
    below = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), 3):
            run = nodes[start:start + 3]
            for k in range(len(run)):
                for number in below[start + k]:
                    paths[number].append(("".join(run[:k]), "".join(run[k + 1:])))
        below = [sum(below[k:k + 3], []) for k in range(0, len(nodes), 3)]
        nodes = [sha("".join(nodes[k:k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
              for s in sources]
    trees = [plain_tree([leaf(r, r[4]) for r in group]) for group in groups]
    root, above = plain_tree([top for top, _ in trees])
    return [(r[0], leaf(r, r[4]), top, root, path + up)
            for group, (top, paths), up in zip(groups, trees, above) for r, path in zip(group, paths)]


def made_up_rows() -> list[tuple]:
    """Made-up rows: one large source, tiny ones, nulls in every column and repeated rows."""
    rng = random.Random(4)
    rows = [(k, rng.choice(["web", "web", "web", "é", "Z", "", None]), rng.choice(["en", None]), k % 7 or None,
             rng.choice([None, "", "a\nb", "x" * 3000, "中\n"]), 1, "p") for k in range(-3, 230)]
    return [*rows, rows[9], rows[9], (None, "web", None, None, None, 1, "p"), (5, "lone", "en", 1, "t", 1, "p"),
            (7, "web", "en", 1, "another row with this id", 1, "p")]


@pytest.mark.parametrize("levels", [2, 7])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(mm, "LEVELS", levels)
    monkeypatch.setattr(mm, "BLOCK", 3 ** levels)
    rows = made_up_rows()
    got = mm.manifest(spark.createDataFrame(rows, SCHEMA), F.lit("changed")).withColumns({
        "folded": mm.folded(F.col("leaf"), F.col("path")), "changed": mm.folded(F.col("shown"), F.col("path")),
        "proof": mm.proof_digest(F.col("path"))}).collect()
    assert all(r.folded == r.root != r.changed for r in got)
    want = plain_manifest(rows)
    key = repr
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got), key=key) \
        == sorted(want, key=key)
    assert {r.proof for r in got} == {sha("".join(a + b for a, b in w[4])) for w in want}


def test_empty_table_and_single_row(spark):
    assert mm.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    row = mm.manifest(spark.createDataFrame([(1, None, None, None, None, 1, "")], SCHEMA)).first()
    assert row.leaf == row.subroot == row.root == sha("1:1----") and row.path == []


def test_removed_line_feeds_are_noticed(spark, tmp_path):
    rows = [(k, "web", "en", 3, "a\nb" if k < 20 else "ab", 1, "") for k in range(40)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in mm.document_proofs(spark, str(tmp_path)).collect()}
    failed = {k for k, r in got.items() if not r.verified}
    assert failed and failed < set(range(20))
    assert all(r.verified == (r.folded_root == r.root) for r in got.values())
