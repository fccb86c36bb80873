"""Win ratios: zero denominators and half-to-even rounding of the exact fraction."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import functions as F

from tipoff.functions import rounded_ratio, safe_ratio


def _round_half_even(num: int, den: int) -> float:
    """Scale the double quotient by 1000, round half to even, unscale."""
    if den == 0:
        return 0.0
    scaled = (num / den) * 1000
    whole = Fraction(scaled)
    q = int(whole)
    rest = whole - q
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and q % 2 == 1):
        q += 1
    return q / 1000


def test_named_cases(spark):
    cases = [(0, 0, 0.0), (2, 3, 0.667), (1, 16, 0.062), (3, 16, 0.188), (5, 16, 0.312), (203, 400, 0.507)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "w bigint, g bigint")
    got = [r.p for r in df.select(rounded_ratio("w", "g").alias("p")).collect()]
    assert got == [c for _, _, c in cases]


def test_every_pair_up_to_300_games(spark):
    pairs = spark.range(0, 301).select(F.col("id").alias("g")).crossJoin(
        spark.range(0, 301).select(F.col("id").alias("w"))).where("w <= g")
    got = pairs.select("w", "g", rounded_ratio("w", "g").alias("p")).collect()
    bad = [(r.w, r.g, r.p) for r in got if r.p != _round_half_even(r.w, r.g)]
    assert not bad, bad[:5]


def test_safe_ratio_keeps_nulls(spark):
    df = spark.createDataFrame([(1, 0), (1, 4), (None, 4), (0, None)], "a bigint, b bigint")
    got = [r.x for r in df.select(safe_ratio("a", "b").alias("x")).collect()]
    assert got == [0.0, 0.25, None, None]
