"""Near duplicates, search, licences, URLs and personal data on small made-up rows."""

from __future__ import annotations

import random
import re
import textwrap

import numpy as np
import pytest

from tipoff.llm import licenses, near_duplicates, personal_data, url_filter
from tipoff.llm.components import components


def test_near_duplicate_classes(spark):
    rng = random.Random(1)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    base, other = text(200), text(200)
    rows = [(k, " ".join([*base[:9 * k], "new", *base[9 * k + 1:]])) for k in range(1, 21)]
    rows += [(30, " ".join(other)), (31, " ".join(other).upper()), (32, "  ".join(other)), (40, " ".join(base[:90] + other[:90])),
             (50, None), (51, ""), (52, " \n"), (60, "a b"), (61, "A  b"), (62, "a c"), (70, "er " * 900), (71, "er " * 899)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")
    got = {r.doc_id: r.class_id for r in near_duplicates.classes(docs).collect()}
    want = {k: k for k, _ in rows} | {k: 1 for k in range(1, 21)} | {31: 30, 32: 30, 61: 60, 71: 70}
    assert got == want
    kept = near_duplicates.keep_first(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())
    assert near_duplicates.classes(docs.limit(0)).count() == 0


def test_one_row_of_a_class_is_kept(spark):
    """Made-up rows: repeated ones, copies without a doc_id, and one doc_id with two texts."""
    words = [f"w{k}" for k in range(100)]
    text, near, other = " ".join(words), " ".join([*words[:-1], "new"]), " ".join(reversed(words))
    rows = [(None, text), (2, near), (2, near), (1, text), (1, text), (1, other), (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = [tuple(r) for r in near_duplicates.keep_first(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, text), (1, other), (None, "alone")], key=str)
    assert [r.class_id for r in near_duplicates.classes(docs).where("doc_id is not null").collect()] == [1] * 5


def test_pairs_at_the_threshold_are_similar():
    for k in range(1, 1000):
        shingles = np.arange(5 * k, dtype=np.uint64)
        assert near_duplicates.aligned(shingles[:4 * k], shingles) == near_duplicates.SIMILARITY
        assert near_duplicates.aligned(shingles[:4 * k - 1], shingles) < near_duplicates.SIMILARITY


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 130)}


def header(name, *more):
    """A made-up file header: a copyright line, then wrapped sentences in a comment."""
    text = " ".join(licenses.SENTENCES[n][0] + "." for n in (name, *more))
    return "/*\n * Copyright (c) 2020 Jane Doe\n *\n * " + "\n * ".join(textwrap.wrap(text, 60)) + "\n */"


def gnu(program, kind, version):
    return (f"This {program} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {kind}"
            f"\nas published by the Free Software Foundation; either\nversion {version} of the License, or (at your "
            "option) any later version.")


@pytest.mark.parametrize("text, want", [
    (header("mit-grant", "mit-notice"), ["MIT"]), (header("isc-grant"), ["ISC"]),
    (header("bsd-grant", "bsd-source", "bsd-binary"), ["BSD-2-Clause"]), (header("agpl-3-any"), ["AGPL-3.0-or-later"]),
    ("Apache License, Version 2.0\nOther parts\n\n" + header("isc-grant"), ["ISC", "Apache-2.0"]),
    (gnu("program", "General Public License", "2"), ["GPL-2.0-or-later"]),
    (gnu("library", "Lesser General Public License", "2.1"), ["LGPL-2.1-or-later"]),
    (None, []), ("", []), ("The licence fee rose.", []),
    ("So it goes. Released under the MIT License. More", ["MIT"]),
    ("menu | about\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("This Source Code Form is subject to the terms of the\n Mozilla Public License, v. 2.0. If", ["MPL-2.0"]),
    ("\n\n".join(s for name in ("bsd-grant", "bsd-source", "bsd-binary") for s in
                 [licenses.SENTENCES[name][0] + "."]), ["BSD-2-Clause"]),
    ("\n\n".join(licenses.SENTENCES[n][0] + "." for n in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
     ["BSD-3-Clause"]),
    ("\n\n".join(licenses.SENTENCES[n][0] + "." for n in ("bsd-binary", "bsd-grant")), []),
    (header("bsd-grant", "bsd-source", "bsd-binary", "bsd-names").replace("the copyright holder", "Example Inc."), ["BSD-3-Clause"]),
    ("      Apache License\n    Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n TERMS AND CONDITIONS", ["Apache-2.0"]),
    ("   GNU GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\n Copyright (C) 2007", ["GPL-3.0-only"]),
    (header("gpl-any"), ["GPL-3.0-or-later"]), ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"]),
    ("/* SPDX-License-Identifier: (GPL-2.0+ OR BSD-3-Clause) */", ["BSD-3-Clause", "GPL-2.0-or-later"]),
    ("SPDX-License-Identifier:\nMIT", []), ("Neither the name of the game nor its rules need permission.", []),
])
def test_licenses(spark, text, want):
    assert licenses.with_licenses(spark.createDataFrame([(text,)], "text string")).first().licenses == want


def test_every_known_sentence_holds_a_trigger():
    assert all(re.search(licenses.TRIGGERS, text) for texts in licenses.SENTENCES.values() for text in texts)


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_url_filter_is_exact(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(url_filter, "PART_BYTES", part_bytes)
    urls = [(k, f"https://WWW.site{k}.example.net/p?x") for k in range(600)]
    urls += [(900, None), (901, "no scheme"), (902, "http://a.org#x"), (903, "http://b.org/de/1"), (904, "http://")]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    listed = spark.createDataFrame([(f"site{k}.example.net",) for k in range(0, 900, 3)] + [("b.org",)], "domain string")
    rules = [url_filter.Rule("allow", "b.org", "/de/"), url_filter.Rule("block", "org", "")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, rules, listed).collect()}
    assert all(got[k] == (f"www.site{k}.example.net", "/p", None, "allow" if k % 3 else "block") for k in range(600))
    assert got[900] == got[901] == got[904] == ("", "", None, "allow")
    assert got[902] == ("a.org", "", "org", "block") and got[903] == ("b.org", "/de/1", "b.org/de/", "allow")


def test_base_spans_equal_the_patterns():
    """Random strings, made up to hit the patterns' edges."""
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choice("a1@.+- 2(9.@b0") for _ in range(rng.randint(0, 40)))
        want = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                 if max(map(int, m[0].split("."))) <= 255]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[ -]", "", m[0])
            want += [(m.start(), 2, m.end())] * (12 <= len(digits) <= 19 and personal_data.luhn(digits))
        want += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                 if 9 <= len(re.findall("[0-9]", m[0])) <= 15]
        assert [(s.start, s.order, s.end) for s in personal_data.find(text) if s.order < 4] == sorted(want), text


def test_context_and_checksums():
    """The numbers are the published examples of their formats, not real ones."""
    text = "IBAN GB82 WEST 1234 5698 7654 32, ssn 123-45-6789. Code 123-45-6789. GB83 WEST 1234 5698 7654 32"
    assert [str(s) for s in personal_data.find(text)][:2] == ["iban:5:32", "national:38:49"]
    assert personal_data.redact("SSN 123-45-6789 2020") == "SSN [NATIONAL] 2020"
    assert personal_data.redact("IBAN GB82 WEST 1234 5698 7654 32 BIC: X, DE12 DE89 3704 0044 0532 0130 00 BLZ") == (
        "IBAN [IBAN] BIC: X, DE12 [IBAN] BLZ")
    zeros = "0" * 5000  # more digits than int() reads
    assert personal_data.redact(f"1.2.3.{zeros} 1.2.{zeros}7.255 1.2.{zeros}256.4") == (
        f"[IP] [IP] 1.2.{zeros}256.4")
    assert personal_data.redact("mail a@b.example now") == "mail [EMAIL] now"
    assert personal_data.redact(None) is None and personal_data.find("9" * 200_000) == []
