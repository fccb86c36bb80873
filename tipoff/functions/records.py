"""Losses and win-loss display text of a team record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def losses(games: str, wins: str) -> Column:
    """Games minus wins: anything that is not a win is a loss."""
    return F.col(games) - F.col(wins)


def record_display(wins: Column | str, losses_: Column | str) -> Column:
    """``'<wins>-<losses>'`` in plain decimal digits, such as ``'12-3'``."""
    w = F.col(wins) if isinstance(wins, str) else wins
    lo = F.col(losses_) if isinstance(losses_, str) else losses_
    return F.concat(w.cast("string"), F.lit("-"), lo.cast("string"))
