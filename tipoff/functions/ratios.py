"""Win ratios.

A ratio of two counts is 0.0 exactly when its denominator is 0; any other
denominator gives the quotient in double precision.  Rounded ratios scale
that quotient by ``10**places``, round half to even and scale back, so
1/16 gives 0.062, 3/16 gives 0.188 and 203/400 gives 0.507 (the double
nearest 203/400 lies just below 0.5075).  ``rint`` is Java's
round-half-even, and the whole expression stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, 0.0 when the denominator is 0.

    Null inputs stay null: only a zero denominator is replaced.
    """
    num, den = _col(numerator), _col(denominator)
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def round_half_even(value: Column | str, places: int = 3) -> Column:
    """Round a double to ``places`` decimals: scale, round half to even, unscale."""
    scale = float(10 ** places)
    return F.rint(_col(value) * F.lit(scale)) / F.lit(scale)


def rounded_ratio(numerator: Column | str, denominator: Column | str, places: int = 3) -> Column:
    """:func:`safe_ratio` rounded half to even to ``places`` decimals."""
    return round_half_even(safe_ratio(numerator, denominator), places)
