"""Records by venue side, month and opponents, and teams or venues booked twice at a time."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.functions import rounded_ratio
from tipoff.operators import standings as st
from tipoff.operators.conferences import CATCH_ALL_TEAM_ID

TEAM = ("sport", "season", "team_id")
SPLITS = {"by_site": "site", "by_month": "month", "by_conference": "opponent_conference_id"}
DAY_MICROS = 86_400_000_000
NOT_PLAYED = ("STATUS_POSTPONED", "STATUS_CANCELED")


def record_splits(schedule: DataFrame) -> DataFrame:
    """Each team's record for every combination of site, month (UTC) and opponent's conference, subtotals included.

    The games are counted once for the finest combination; all subtotals are made from these counts.
    ``by_site`` and so on tell a subtotal, whose column is null, from an opponent without conference.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("game_date") / DAY_MICROS).cast("int"))
    games = st.completed_games(schedule).withColumn("month", F.date_format(day, "yyyy-MM"))
    finest = (st.unpivot_sides(games, ("sport", "season", "month"))
              .groupBy(*TEAM, F.when(F.col("is_home"), "home").otherwise("road").alias("site"), "month", "opponent_conference_id")
              .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins")))
    names = list(SPLITS.values())
    sets = [[*TEAM, *chosen] for size in range(len(names) + 1) for chosen in combinations(names, size)]
    counts = finest.groupingSets([[F.col(name) for name in columns] for columns in sets], *TEAM, *names).agg(
        *[(F.grouping(column) == 0).alias(flag) for flag, column in SPLITS.items()],
        F.sum("games").alias("games"), F.sum("wins").alias("wins"))
    return counts.select(*TEAM, *SPLITS, *names, "games", "wins", (F.col("games") - F.col("wins")).alias("losses"),
                         rounded_ratio("wins", "games").alias("win_pct"))


def booking_conflicts(schedule: DataFrame, minutes: int = 120) -> DataFrame:
    """Runs of games of one team, or at one venue, that each start less than ``minutes`` after the one before.

    Venues are shared by all sports.  Bookings at the same time are taken together first, so a window
    holds the different starting times of one team or venue, however often its games are listed.
    """
    def booked(kind: str, sport: F.Column, who: str) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), sport.alias("sport"), F.col(who).alias("booked_id"))

    none = F.lit(None).cast("string")
    game = F.concat_ws("/", "sport", F.col("game_id").cast("string"))
    bookings = (schedule.where(~F.coalesce(F.col("status_type_name").isin(*NOT_PLAYED), F.lit(False)))
                .select("game_date", game.alias("game"), F.explode(F.array(
                    booked("team", F.col("sport"), "home_id"), booked("team", F.col("sport"), "away_id"),
                    booked("venue", none, "venue_id"))).alias("b")).select("b.*", "game_date", "game")
                .where(F.col("booked_id").isNotNull() & ((F.col("kind") == "venue") | (F.col("booked_id") != CATCH_ALL_TEAM_ID))))
    key = ("kind", "sport", "booked_id")
    starts = bookings.groupBy(*key, "game_date").agg(F.collect_set("game").alias("at_once"))
    order = Window.partitionBy(*key).orderBy("game_date")
    gap = F.unix_micros("game_date") - F.unix_micros(F.lag("game_date").over(order))
    runs = (starts.withColumn("opens", F.coalesce(gap >= minutes * 60_000_000, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("opens").over(order))
            .groupBy(*key, "run").agg(F.min("game_date").alias("first_start"), F.max("game_date").alias("last_start"),
                                      F.array_sort(F.array_distinct(F.flatten(F.collect_list("at_once")))).alias("game_keys")))
    return runs.where(F.size("game_keys") > 1).select(
        *key, "first_start", "last_start", F.size("game_keys").cast("bigint").alias("games"), "game_keys")
