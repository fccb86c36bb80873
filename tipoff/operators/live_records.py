"""Records up to the minute: the schedule's results and games that only the feed reports as final."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.operators import standings as st

KEYS = ("sport", "season")


def _is_number(score: str) -> Column:
    return F.col(score).rlike(r"\A[0-9]+\z")


def _magnitude(score: str) -> Column:
    """Orders texts of digits as numbers, however long they are."""
    digits = F.regexp_replace(score, "^0+", "")
    return F.struct(F.length(digits), digits)


def feed_finals(observations: DataFrame) -> DataFrame:
    """Games with a final status and two different scores: sport, game_id, home_won."""
    home, away = _magnitude("home_score"), _magnitude("away_score")
    return (observations.where(F.col("status").startswith("Final") & _is_number("home_score")
                               & _is_number("away_score") & (home != away))
            .select("sport", F.col("game_id").alias("feed_game_id"), (home > away).alias("home_won")))


def live_records(schedule: DataFrame, observations: DataFrame) -> DataFrame:
    """Season records of every team and conference, and how many of the games only the feed has as final.

    ``schedule`` holds the current schedule's rows and ``observations`` each game's newest
    feed row.  Completed schedule rows count as they are.  For other rows that the feed
    reports as final, the side with the higher score has won.
    """
    completed = F.coalesce("status_type_completed", F.lit(False))
    finals = feed_finals(observations)
    seen = schedule.where(~completed).withColumn("feed_game_id", F.col("game_id").cast("string"))
    live = (seen.join(finals, ["sport", "feed_game_id"])
            .withColumns({"home_winner": F.col("home_won"), "away_winner": ~F.col("home_won"), "live": F.lit(True)}))
    games = schedule.where(completed).withColumn("live", F.lit(False))
    games = games.unionByName(live.select(*games.columns))
    totals = st.team_totals(st.unpivot_sides(games, [*KEYS, "live"]), [*KEYS, "live"])
    return (totals.groupBy(*KEYS, "team_id", "conference_id")
            .agg(*[F.sum(c).alias(c) for c in st.COUNT_COLUMNS],
                 F.sum(F.when(F.col("live"), F.col("total_games")).otherwise(0)).alias("live_games"))
            .transform(st.with_losses).transform(st.with_displays).transform(st.with_rounded_ratios)
            .select(*KEYS, *st.RECORD_COLUMNS, "live_games"))
