"""URL filter: domain rules, and exact membership in a blocklist by a cascade of Bloom filters.

The first filter of the cascade holds the listed domains, the second those of the
collection's other domains that the first one takes for listed, the third
the listed ones that the second one takes for false, and so on until a level
errs on no domain of the collection.  A domain is listed if the first
level that doesn't know it is an even one.  Since all domains of the collection
were tried, the answer is exact for them, and the pages are judged without a join.

A cascade takes about two bytes for each listed domain.  Domains are split by hash
into parts whose filters stay under ``PART_BYTES``; pages are read once for
each part, so what is broadcast at a time is bounded however long the list is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.llm.arrays import mix
from tipoff.llm.tables import stored

PART_BYTES = 64 << 20
BITS_PER_KEY = 10
PROBES = 7
WORD_BITS = 64


@dataclass(frozen=True)
class Rule:
    """``action`` (allow or block) for a domain with its subdomains, under a path prefix."""

    action: str
    domain: str
    path: str

    @property
    def text(self) -> str:
        return self.domain + self.path


def host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def domains(host: Column) -> Column:
    """The host and the domains above it: ``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Text and action of the longest rule that fits, as a struct; null where none does."""
    tried = F.lit(None).cast("struct<text:string,action:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.domain) | host.endswith("." + rule.domain)) & path.startswith(rule.path)
        tried = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.action).alias("action"))
                       ).otherwise(tried)
    return tried


def key_bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The ``PROBES`` bits of each key in a filter of ``size`` bits, as rows."""
    step = mix(keys.view(np.uint64) + mix(np.array([level + 1], np.uint64)))
    places = np.arange(PROBES, dtype=np.uint64)[:, None] * (mix(step) | np.uint64(1)) + step
    return (places % np.uint64(size)).astype(np.int64)


@dataclass
class Cascade:
    """Bit arrays of the levels, for the keys of one part."""

    levels: list[np.ndarray]

    def in_level(self, keys: np.ndarray, level: int) -> np.ndarray:
        bits = self.levels[level]
        places = key_bits(keys, level, len(bits) * WORD_BITS)
        return (bits[places // WORD_BITS] >> (places % WORD_BITS).astype(np.uint64) & np.uint64(1)).all(0)

    def listed(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key of the collection is listed."""
        answer = np.zeros(len(keys), bool)
        left = np.arange(len(keys))
        for level in range(len(self.levels)):
            left = left[self.in_level(keys[left], level)]
            answer[left] = level % 2 == 0
        return answer


def build_level(keys: DataFrame, level: int, count: int) -> np.ndarray:
    """A Bloom filter of ``count`` keys, its words put together by Spark."""
    words = max(1, -(-count * BITS_PER_KEY // WORD_BITS))

    def positions(keys: pd.Series) -> pd.Series:
        return pd.Series(list(key_bits(keys.to_numpy(), level, words * WORD_BITS).T))

    bit = keys.select(F.explode(F.pandas_udf(positions, "array<long>")("key")).alias("bit"))
    rows = (bit.groupBy(F.floor(F.col("bit") / WORD_BITS).alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(bit % {WORD_BITS} as int))")).alias("bits")).toPandas())
    out = np.zeros(words, np.uint64)
    out[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def known(key: Column, cascade: Broadcast, level: int) -> Column:
    """Whether one level takes the key for one of its own."""
    def found(keys: pd.Series) -> pd.Series:
        return pd.Series(cascade.value.in_level(keys.to_numpy(), level))

    return F.pandas_udf(found, "boolean")(key)


def build(keys: DataFrame) -> Cascade:
    """The cascade over ``keys`` (key, listed), which are all keys that will be asked for."""
    spark = keys.sparkSession
    cascade = Cascade([])
    sides = {True: keys.where("listed").select("key"), False: keys.where("not listed").select("key")}
    inside = True
    while count := sides[inside].count():
        level = len(cascade.levels)
        cascade.levels.append(build_level(sides[inside], level, count))
        shared = spark.sparkContext.broadcast(Cascade(cascade.levels[:]))
        sides[not inside] = stored(sides[not inside].where(known(F.col("key"), shared, level)), "false-positives")
        inside = not inside
    return cascade


def any_listed(keys: Column, cascade: Broadcast, part: int, parts: int) -> Column:
    """Whether an array of keys holds a listed one of the given part."""
    def found(rows: pd.Series) -> pd.Series:
        sizes = rows.map(len).to_numpy()
        hit = np.zeros(len(rows), bool)
        if sizes.sum():
            flat = np.concatenate(rows.to_numpy()).astype(np.int64)
            listed = cascade.value.listed(flat) & (flat % parts == part)
            hit[np.repeat(np.arange(len(rows)), sizes)[listed]] = True
        return pd.Series(hit)

    return F.pandas_udf(found, "boolean")(keys)


def judge(pages: DataFrame, rules: list[Rule], blocklist: DataFrame) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict.

    The longest fitting rule decides; without one, a page is blocked if ``blocklist``
    (domain) lists its host or a domain above it, and else allowed.  A null URL or
    one without ``://`` has an empty host, which no list blocks.
    """
    judged = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ask = judged.select(F.explode(domains(F.col("host"))).alias("domain")).where("domain <> ''").distinct()
    listed = blocklist.select(F.lower("domain").alias("domain")).distinct().withColumn("listed", F.lit(True))
    keys = stored(ask.join(listed, "domain", "left")
                  .select(F.xxhash64("domain").alias("key"), F.coalesce("listed", F.lit(False)).alias("listed")),
                  "domains")
    bytes_needed = 2 * keys.where("listed").count()
    parts = 1 + bytes_needed // PART_BYTES

    blocked = F.lit(False)
    for part in range(parts):
        shared = pages.sparkSession.sparkContext.broadcast(build(keys.where(F.pmod("key", F.lit(parts)) == part)))
        asked = F.transform(domains(F.col("host")), lambda d: F.xxhash64(d))
        judged = judged.withColumn(f"_part{part}", any_listed(asked, shared, part, parts))
        if parts > 1:
            judged = stored(judged, "judged-part")
        blocked = blocked | F.col(f"_part{part}")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(rule["action"], F.when(blocked, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", rule["text"].alias("rule"), verdict.alias("verdict"))
