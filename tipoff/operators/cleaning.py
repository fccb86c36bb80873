"""Repair the current schedule: gaps and contradictions are mended, and every repair is named."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEASON = ("sport", "season")
CLEAN_COLUMNS = ("sport", "season", "season_type", "game_id", "game_date", "home_id", "away_id", "home_display_name",
                 "away_display_name", "home_conference_id", "away_conference_id", "home_score", "away_score",
                 "home_winner", "away_winner", "neutral_site", "venue_id", "status_type_name", "status_type_completed")


def usual_conferences(schedule: DataFrame) -> DataFrame:
    """The conference that each team is listed with most often in a season: sport, season, team_id, conference_id.

    No conference counts as one.  Ties go to a conference before none, then to the smaller id.
    """
    side = lambda name: F.struct(F.col(f"{name}_id").alias("team_id"), F.col(f"{name}_conference_id").alias("conference_id"))
    counts = (schedule.select(*SEASON, F.inline(F.array(side("home"), side("away"))))
              .groupBy(*SEASON, "team_id", "conference_id").agg(F.count(F.lit(1)).alias("n")))
    # A null sorts below all ids, also below the negated ones.
    return counts.groupBy(*SEASON, "team_id").agg(
        F.max_by("conference_id", F.struct("n", -F.col("conference_id"))).alias("conference_id"))


def cleaned_schedule(schedule: DataFrame, teams: DataFrame) -> DataFrame:
    """The rows of ``schedule`` with repairs; rows that are then equal become one.

    * a missing completed flag follows from the status name;
    * in a completed game with different scores, the higher side is the winner;
    * each team has its season's usual conference and its name in ``teams``.

    ``repairs`` lists the columns that were changed in any of the merged rows, and ``conflict`` marks
    games that still have different rows.
    """
    conferences, names = usual_conferences(schedule), teams.select("team_id", "display_name")
    rows = schedule.select(*CLEAN_COLUMNS)
    for side in ("home", "away"):
        rows = (rows.join(conferences.select(*SEASON, F.col("team_id").alias(f"{side}_id"),
                                             F.col("conference_id").alias(f"{side}_usual")), [*SEASON, f"{side}_id"], "left")
                .join(names.select(F.col("team_id").alias(f"{side}_id"), F.col("display_name").alias(f"{side}_name")),
                      f"{side}_id", "left"))
    completed = F.coalesce("status_type_completed", F.col("status_type_name") == "STATUS_FINAL", F.lit(False))
    decided = completed & F.coalesce(F.col("home_score") != F.col("away_score"), F.lit(False))
    repaired: dict[str, Column] = {"status_type_completed": completed}
    for side, other in (("home", "away"), ("away", "home")):
        repaired[f"{side}_winner"] = (F.when(decided, F.col(f"{side}_score") > F.col(f"{other}_score"))
                                      .otherwise(F.col(f"{side}_winner")))
        repaired[f"{side}_conference_id"] = F.col(f"{side}_usual")
        repaired[f"{side}_display_name"] = F.coalesce(f"{side}_name", f"{side}_display_name")
    changed = F.array_compact(F.array(*[F.when(~F.col(name).eqNullSafe(repaired[name]), F.lit(name))
                                        for name in sorted(repaired)]))
    mended = rows.select(*[repaired.get(name, F.col(name)).alias(name) for name in CLEAN_COLUMNS], changed.alias("changed"))
    # A set of repairs is one of few, however often a row is repeated.
    merged = mended.groupBy(*CLEAN_COLUMNS).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("changed")))).alias("repairs"))
    versions = F.count(F.lit(1)).over(Window.partitionBy(*SEASON, "game_id"))
    return merged.withColumn("conflict", versions > 1)
