"""Fingerprints and links against plain versions that compare every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tipoff.llm import simhash_links as sl


def plain_fingerprint(text: str | None) -> int:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], ids: list[int]) -> list[int]:
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least: dict[int, int] = {}
    for g, i in zip(group, ids):
        least[g] = min(i, least.get(g, i))
    return [least[g] for g in group]


def made_up_texts() -> list[str | None]:
    """Made-up texts with copies that differ in a few of many words, and odd ones."""
    rng = random.Random(5)
    words = ["Ball", "court", "Énd", "run", "x\x85y", "tip", "中文", "a" * 70] + [f"w{k}" for k in range(200)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One two", "ONE TWO", "one two three", "\x1c", "ÀB", "àb"]
    for _ in range(40):
        body = rng.choices(words, k=300)
        for _ in range(4):
            texts.append(rng.choice([" ", "\n", " \r"]).join(body))
            body = list(body)
            body[rng.randrange(300)] = rng.choice(words)
    return texts


def test_groups_equal_a_comparison_of_all_pairs(spark):
    texts = made_up_texts()
    rows = [(3 * k % 1009, text, k) for k, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[12]], "doc_id long, text string, fingerprint long")
    got = sorted((r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in sl.linked_groups(docs).collect())
    prints = [plain_fingerprint(text) for text in texts]
    want = list(zip([r[0] for r in rows], prints, plain_groups(prints, [r[0] for r in rows])))
    assert got == sorted([*want, want[12]])
    assert len({w[2] for w in want}) < 150


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    monkeypatch.setattr(sl, "PIECE_BYTES", 7)
    for text in made_up_texts():
        assert sl.fingerprint(None if text is None else text.encode()) % 2 ** 64 == plain_fingerprint(text)


def test_shards_of_several_trees_lose_no_link(spark, monkeypatch):
    rng = random.Random(8)
    near = [0]
    while len(near) < 300:
        near.append(rng.choice(near) ^ sum({1 << rng.randrange(64) for _ in range(4)}))
    ids = [int(np.uint64(n).astype(np.int64)) for n in dict.fromkeys(near)]
    prints = spark.createDataFrame([(i,) for i in ids], "fingerprint long")
    want = plain_groups([i % 2 ** 64 for i in ids], ids)
    for size in (4096, 16):
        monkeypatch.setattr(sl, "TREE_SIZE", size)
        links = [(r.a, r.b) for r in sl.near_links(prints).collect()]
        assert all(((a ^ b) % 2 ** 64).bit_count() <= 3 for a, b in links)
        group = {i: i for i in ids}
        for a, b in links:
            old, new = group[a], group[b]
            group = {i: new if g == old else g for i, g in group.items()}
        assert len(set(group.values())) == len(set(want))


def test_no_rows_and_no_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sl.linked_groups(empty).count() == 0
    docs = spark.createDataFrame([(None, "same text here"), (None, None), (4, "same text here")], empty.schema)
    assert sorted(str(r.component_id) for r in sl.linked_groups(docs).collect()) == ["4", "4", "None"]
