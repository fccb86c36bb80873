"""Licences stated in texts, recognised sentence by sentence.

Sentences are normalised to lower-case words, those that licences are known to
use get identifiers, and the sequence of a text's identifiers is matched
against ordered rules: a rule holds where its sentences follow each other, other
known sentences between them allowed.  All of it is one projection of built-in
SQL functions over the texts, without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.tables import documents

#: Known sentences of public licences and notices, by identifier, as they are published.
SENTENCES = {
    "mit-name": ["Released under the MIT License", "Licensed under the MIT License", "The MIT License", "MIT License",
                 "This project is licensed under the MIT License",
                 "This software is released under the MIT License"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software"],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                  "in all copies",
                  "Permission to use, copy, modify, and distribute this software for any purpose with or without fee "
                  "is hereby granted, provided that the above copyright notice and this permission notice appear in "
                  "all copies"],
    "apache-2": ["Licensed under the Apache License, Version 2.0", "Released under the Apache License, Version 2.0",
                 "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                 "in compliance with the License", "Apache License, Version 2.0",
                 "Apache License Version 2.0, January 2004",
                 "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
                 "Apache License Version 2.0, January 2004 https://www.apache.org/licenses/"],
    "gpl-3": ["This work is licensed under the GNU General Public License, version 3",
              "Licensed under the GNU General Public License, version 3", "GNU General Public License version 3",
              "GNU General Public License v3.0", "GNU General Public License Version 3, 29 June 2007"],
    "gpl-2": ["This work is licensed under the GNU General Public License, version 2",
              "Licensed under the GNU General Public License, version 2", "GNU General Public License version 2",
              "GNU General Public License Version 2, June 1991",
              "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
              "General Public License version 2 as published by the Free Software Foundation"],
    "lgpl-3": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "lgpl-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "agpl-3": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "gpl-any": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version"],
    "gpl-2-any": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation, either version 2 of the "
                  "License, or (at your option) any later version"],
    "lgpl-3-any": ["This library is free software: you can redistribute it and/or modify it under the terms of the "
                   "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 "
                   "of the License, or (at your option) any later version"],
    "agpl-3-any": ["This program is free software: you can redistribute it and/or modify it under the terms of the "
                   "GNU Affero General Public License as published by the Free Software Foundation, either version 3 "
                   "of the License, or (at your option) any later version"],
    # Notices with semicolons name the licence in one part and its version in the next.
    "gpl-terms": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation"],
    "lgpl-terms": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                   "as published by the Free Software Foundation"],
    "version-2-any": ["either version 2 of the License, or (at your option) any later version"],
    "version-2.1-any": ["either version 2.1 of the License, or (at your option) any later version"],
    "version-3-any": ["either version 3 of the License, or (at your option) any later version"],
    "gpl-no-warranty": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
                        "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution"],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                  "or promote products derived from this software without specific prior written permission",
                  "The name of the author may not be used to endorse or promote products derived from this software "
                  "without specific prior written permission"],
    "mpl-2": ["Mozilla Public License Version 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0",
              "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-0": ["Licensed under CC0 1.0", "This work is dedicated to the public domain under CC0 1.0 Universal"],
}

#: Licence and the identifiers that state it, in their order.  Of the rules that begin alike the first that holds counts.
#: Identifiers with two spaces between them follow each other directly.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-name"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-2"]),
    ("GPL-3.0-or-later", ["gpl-any"]),
    ("GPL-3.0-or-later", ["gpl-terms  version-3-any"]),
    ("GPL-2.0-or-later", ["gpl-2-any"]),
    ("GPL-2.0-or-later", ["gpl-terms  version-2-any"]),
    ("LGPL-3.0-or-later", ["lgpl-3-any"]),
    ("LGPL-3.0-or-later", ["lgpl-terms  version-3-any"]),
    ("LGPL-2.1-or-later", ["lgpl-terms  version-2.1-any"]),
    ("AGPL-3.0-or-later", ["agpl-3-any"]),
    ("LGPL-3.0-only", ["lgpl-3"]),
    ("LGPL-2.1-only", ["lgpl-2.1"]),
    ("AGPL-3.0-only", ["agpl-3"]),
    ("GPL-3.0-only", ["gpl-3"]),
    ("GPL-2.0-only", ["gpl-2"]),
    ("MPL-2.0", ["mpl-2"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC0-1.0", ["cc-0"]),
]

#: Where a sentence names its owner: the normalised words around any name, and the known sentence's words for them.
#: A name that ends in a full stop, such as Inc., leaves only what follows it.
OWNER = r"^(?:neither the names? of .+ )?n?or the names of (?:its|the|their|any) contributors"
ANY_OWNER = "neither the name of the copyright holder nor the names of its contributors"

#: A licence tag with one or several names, such as "MIT OR Apache-2.0".
TAG = r"(?i)SPDX-License-Identifier:[ \t]*([^\r\n]*)"

NOT_WORDS = r"[^\p{L}\p{N}.]+|\.(?![\p{L}\p{N}])"
SENTENCE_END = r"[.!?;:]+(?:\s+|$)"
#: A line without letters and digits, as between the paragraphs of a comment, ends a sentence too.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"
#: Every known sentence holds one of these, so texts without them need no further look.
TRIGGERS = r"(?i)licen[cs]e|permission|redistribut|warranty|public domain"


def known_sentences() -> dict[str, str]:
    """Identifiers by normalised text.

    A sentence with a colon or semicolon is known by its longest part, as texts are cut there too.
    """
    def normal(sentence: str) -> str:
        return " ".join(re.findall(r"[^\W_]+(?:\.[^\W_]+)*", sentence.lower()))

    return {max(map(normal, re.split(SENTENCE_END, text)), key=len): name
            for name, texts in SENTENCES.items() for text in texts}


def tag_names() -> dict[str, str]:
    """Identifiers of the licence names in tags, in lower case; GPL names of both styles are known."""
    names = {licence: f"tag-{licence}" for licence, _ in RULES}
    older = {re.sub("-only$", "", re.sub("-or-later$", "+", licence)): tag for licence, tag in names.items()}
    return {name.lower(): tag for name, tag in (older | names).items()}


def tag_ids(text: Column) -> Column:
    """Identifiers of the licences that a text's tags name, null for other words."""
    known = F.create_map(*[F.lit(x) for pair in tag_names().items() for x in pair])
    words = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TAG), F.lit(1)), lambda tag: F.split(tag, r"[\s()]+")))
    return F.transform(words, lambda word: F.try_element_at(known, F.lower(word)))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in their order, and then those of its tags.

    What stands between two sentence ends is known as a whole, or else line by line.
    """
    known = F.create_map(*[F.lit(x) for pair in known_sentences().items() for x in pair])

    def name(part: Column) -> Column:
        words = F.trim(F.regexp_replace(F.lower(part), NOT_WORDS, " "))
        return F.try_element_at(known, F.regexp_replace(words, OWNER, ANY_OWNER))

    parts = F.split(text, rf"{SENTENCE_END}|{PARAGRAPH_END}")
    names = F.transform(parts, lambda part: F.when(name(part).isNotNull(), F.array(name(part)))
                        .otherwise(F.transform(F.split(part, "\n"), name)))
    return F.array_compact(F.concat(F.flatten(names), tag_ids(text)))


def stated_licenses(ids: Column) -> Column:
    """Licences whose rule the identifiers follow, each once, in the order of the rules."""
    line = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))
    held: dict[str, list[Column]] = {}
    tags = [(licence, [tag]) for licence, tag in dict.fromkeys((licence, f"tag-{licence}") for licence, _ in RULES)]
    for licence, names in [*RULES, *tags]:
        rule = ".*".join(f" {re.escape(name)} " for name in names)
        held.setdefault(names[0], []).append(F.when(line.rlike(rule), F.lit(licence)))
    return F.array_distinct(F.array_compact(F.array(*[F.coalesce(*rules) for rules in held.values()])))


def with_licenses(docs: DataFrame) -> DataFrame:
    """Add ``sentences`` and ``licenses``, arrays of identifiers and SPDX names, to rows with a ``text``.

    Sentences end at punctuation, at blank lines or, as in headings and lists, with their
    line; a sentence that is wrapped over several lines is found as well.  Both arrays are
    empty for null and empty texts and where no licence is stated.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    nothing = F.array().cast("array<string>")
    ids = F.when(text.rlike(TRIGGERS), sentence_ids(text)).otherwise(nothing)
    found = docs.withColumn("sentences", ids)
    return found.withColumn("licenses", F.when(F.size("sentences") > 0, stated_licenses(F.col("sentences")))
                            .otherwise(nothing))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    return with_licenses(documents(spark, tables_dir).select("doc_id", "text")).select("doc_id", "sentences", "licenses")
