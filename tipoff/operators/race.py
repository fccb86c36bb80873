"""The race for first place in every conference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONFERENCE = ("sport", "season", "conference_id")
OPEN_STATUSES = ("STATUS_SCHEDULED", "STATUS_IN_PROGRESS")


def conference_games(schedule: DataFrame) -> DataFrame:
    """Regular-season games within a conference, with the flags ``played`` and ``left``."""
    played = F.coalesce("status_type_completed", F.lit(False))
    return (schedule.where(~F.col("season_type").eqNullSafe(3)
                           & (F.col("home_conference_id") == F.col("away_conference_id")))
            .withColumns({"played": played, "left": ~played & F.col("status_type_name").isin(*OPEN_STATUSES),
                          "conference_id": F.col("home_conference_id")})
            .where("played or left"))


def _greatest_of_others(value: str) -> Column:
    """The greatest value among a conference's other teams, null if there are none."""
    teams = Window.partitionBy(*CONFERENCE).orderBy("team_id")
    return F.greatest(F.max(value).over(teams.rowsBetween(Window.unboundedPreceding, -1)),
                      F.max(value).over(teams.rowsBetween(1, Window.unboundedFollowing)))


def conference_race(schedule: DataFrame) -> DataFrame:
    """Each team's conference record, games behind and left, and whether first place is decided for it.

    ``best_pct`` and ``worst_pct`` are the ratios after winning or losing all games left.
    A team has clinched when its worst beats every other team's best, and is out when
    another team's worst beats its best.  Windows span the teams of one conference.
    """
    sides = conference_games(schedule).select(*CONFERENCE, "played", "left", F.inline(F.array(*[
        F.struct(F.col(f"{side}_id").alias("team_id"), F.col(f"{side}_winner").alias("won"))
        for side in ("home", "away")])))
    record = sides.groupBy(*CONFERENCE, "team_id").agg(
        F.count_if(F.col("played") & F.col("won")).alias("conf_wins"), F.count_if("played").alias("played"),
        F.count_if("left").alias("games_left"))
    games = F.col("played") + F.col("games_left")
    record = record.withColumns({"conf_losses": F.col("played") - F.col("conf_wins"),
                                 "best_pct": (F.col("conf_wins") + F.col("games_left")) / games,
                                 "worst_pct": F.col("conf_wins") / games})
    ahead = F.col("conf_wins") - F.col("conf_losses")
    return record.select(
        *CONFERENCE, "team_id", "conf_wins", "conf_losses", "games_left",
        ((F.max(ahead).over(Window.partitionBy(*CONFERENCE)) - ahead) / 2).alias("games_behind"),
        "best_pct", "worst_pct",
        F.coalesce(F.col("worst_pct") > _greatest_of_others("best_pct"), F.lit(True)).alias("clinched"),
        F.coalesce(_greatest_of_others("worst_pct") > F.col("best_pct"), F.lit(False)).alias("eliminated"))
