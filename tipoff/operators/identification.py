"""Find the scheduled game behind feed events that came without an id.

A game fits an event if it has the same sport and teams, starts at most ``HOURS`` before or after the
document was fetched, and the document doesn't list it under its own id.  The nearest game in time is
taken, unless there are several, or several events of the document would take the same one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOURS = 24
DAY_MICROS = 86_400_000_000
EVENT = ("doc_id", "event_pos", "competition_pos")


def identify_games(board: DataFrame, schedule: DataFrame, hours: int = HOURS) -> DataFrame:
    """One row per ``board`` row without game_id: outcome (none, ambiguous or matched) and the game's id.

    ``board`` holds scoreboard rows with doc_id, sport and fetched_at.  Games are joined by teams and
    starting day, so the meetings of a pair on other days are never compared.  A document's rows are
    gathered once, to set its events without id against the ids that it lists.
    """
    event = F.struct("event_pos", "competition_pos", "home_team_id", "away_team_id")
    documents = (board.groupBy("doc_id", "sport", "fetched_at")
                 .agg(F.collect_set("game_id").alias("listed"),
                      F.collect_list(F.when(F.col("game_id").isNull(), event)).alias("unnamed")))
    day = lambda micros: F.floor(micros / DAY_MICROS)
    fetched, reach = F.unix_micros("fetched_at"), hours * 3_600_000_000
    events = (documents.select("doc_id", "sport", fetched.alias("fetched"), "listed", F.inline("unnamed"))
              .withColumn("day", F.explode(F.sequence(day(F.col("fetched") - reach), day(F.col("fetched") + reach)))))
    games = schedule.select(
        "sport", F.col("home_id").cast("string").alias("home_team_id"), F.col("away_id").cast("string").alias("away_team_id"),
        F.unix_micros("game_date").alias("starts"), day(F.unix_micros("game_date")).alias("day"),
        F.col("game_id").cast("string").alias("game")).distinct()

    away = F.abs(F.col("fetched") - F.col("starts"))
    fits = (away <= reach) & ~F.array_contains("listed", F.col("game"))
    pairs = (events.join(games, ["sport", "home_team_id", "away_team_id", "day"], "left")
             .groupBy(*EVENT, "sport", "home_team_id", "away_team_id", F.when(fits, F.col("game")).alias("game"))
             .agg(F.min(F.when(fits, away)).alias("distance")))
    nearest = F.col("distance") == F.min("distance").over(Window.partitionBy(*EVENT))
    claimed = (pairs.withColumn("game", F.when(nearest, F.col("game")))
               .withColumn("claims", F.count("game").over(Window.partitionBy("doc_id", "game"))))
    found = claimed.groupBy(*EVENT, "sport", "home_team_id", "away_team_id").agg(
        F.count("game").alias("games"), F.max("claims").alias("claims"), F.max("game").alias("game"))
    outcome = (F.when(F.col("games") == 0, "none")
               .when((F.col("games") > 1) | (F.col("claims") > 1), "ambiguous").otherwise("matched"))
    return found.select(*EVENT, "sport", "home_team_id", "away_team_id", outcome.alias("outcome"),
                        F.when(outcome == "matched", F.col("game")).alias("game_id"))
