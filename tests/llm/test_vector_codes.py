"""Codes and codebooks against rounds that measure every distance."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tipoff.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int, code string, rows int"


def plain_codes(rows: list[tuple]) -> tuple[list[tuple], str]:
    kept = sorted((r[0], [math.floor(4096 * x) for x in r[1]], r[2]) for r in rows
                  if r[1] and all(x is not None and math.isfinite(x) for x in r[1]))
    width = len(kept[0][1]) // 8
    parts = [[k[1][p * width:(p + 1) * width] for k in kept] for p in range(8)]
    books = [part[:16] for part in parts]

    def assign(part, book):
        distances = [[sum((a - b) ** 2 for a, b in zip(point, entry)) for entry in book] for point in part]
        return [(d.index(min(d)), min(d)) for d in distances]

    for _ in range(6):
        for p in range(8):
            chosen = [c for c, _ in assign(parts[p], books[p])]
            for e in set(chosen):
                mine = [point for point, c in zip(parts[p], chosen) if c == e]
                books[p][e] = [sum(column) // len(mine) for column in zip(*mine)]
    last = [assign(parts[p], books[p]) for p in range(8)]
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return [(k[0], "".join(f"{last[p][n][0]:02x}" for p in range(8)), sum(last[p][n][1] for p in range(8)))
            for n, k in enumerate(kept)], hashlib.sha256(text.encode()).hexdigest()


def made_up_vectors(count: int) -> list[tuple]:
    """Made-up vectors in clumps, with ties, repeated vectors and damaged ones."""
    rng = random.Random(count)
    centres = [[rng.gauss(0, .3) for _ in range(16)] for _ in range(12)]
    rows = [(7 * k, [round((c + rng.gauss(0, .05)) * 64) / 64 for c in rng.choice(centres)], k % 3 or None, "", 1)
            for k in range(count)]
    return [*rows, (7 * count, rows[0][1], 2, "", 1), (-5, None, 1, "", 1), (-4, [], 1, "", 1),
            (-3, [None] * 16, None, "", 1), (-2, [math.nan] * 16, 1, "", 1), (-1, [math.inf] + [0.0] * 15, 1, "", 1)]


@pytest.mark.parametrize("count, block", [(3, 8192), (700, 8192), (700, 50)])
def test_codes_equal_plain_rounds(spark, monkeypatch, count, block):
    monkeypatch.setattr(vc, "BLOCK_VECTORS", block)
    rows = made_up_vectors(count)
    codes, books = vc.compressed(spark.createDataFrame(rows, SCHEMA).repartition(3))
    want, digest = plain_codes(rows)
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == want
    assert vc.codebook_digest(books) == digest


def test_trees_rule_out_most_combinations():
    rng = np.random.default_rng(2)
    centres = rng.integers(-4000, 4000, (16, 8))
    points = np.repeat(centres, 200, 0) + rng.integers(-50, 50, (3200, 8))
    tree, order = vc.Tree.grow(points, 12)
    assert (points[order] == tree.points).all()
    whole, _, uncertain, _ = vc.nearest(tree, centres)
    assert len(whole) < 200 and len(uncertain) < 320
    assert (vc.point_entries(tree, centres) == order // 200).all()


def test_label_errors_and_empty_tables(spark, tmp_path):
    rows = made_up_vectors(40)
    for name, part in (("some", rows), ("none", [])):
        spark.createDataFrame(part, SCHEMA).write.parquet(str(tmp_path / name / "embeddings.parquet"))
    got = vc.embedding_codes(spark, str(tmp_path / "some")).collect()
    label = {r[0]: r[2] for r in rows}
    for r in got:
        assert r.label_error == sum(o.error for o in got if label[o.vec_id] == label[r.vec_id])
    empty = vc.embedding_codes(spark, str(tmp_path / "none"))
    assert empty.count() == 0 and empty.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
