"""Season analytics over the current schedule (each season's newest snapshot).

Inputs are schedule rows; the team-level operators work on the completed
sides of :func:`tipoff.operators.standings.team_games`, where repeated rows
count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff.functions import rounded_ratio
from tipoff.operators import standings as st

SEASON = ("sport", "season")


def completed_sides(schedule: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Completed team sides with the season keys and any ``extra`` game columns.

    Both sides come from one scan through a generator over a two-element
    array; season reports push no filter that a union could place in two scans.
    """
    games = st.completed_games(schedule)

    def side(me: str, other: str, home: bool):
        return F.struct(
            F.col(f"{me}_id").alias("team_id"), F.col(f"{other}_id").alias("opponent_id"),
            F.lit(home).alias("is_home"), F.col(f"{me}_winner").alias("won"),
            F.col(f"{me}_conference_id").alias("conference_id"),
            F.col(f"{other}_conference_id").alias("opponent_conference_id"),
            F.col(f"{me}_score").alias("team_score"), F.col(f"{other}_score").alias("opponent_score"))
    return games.select(*SEASON, "game_id", "game_date", *extra,
                        F.inline(F.array(side("home", "away", True), side("away", "home", False))))


def number_games(sides: DataFrame, keys: tuple[str, ...] = (*SEASON, "team_id")) -> DataFrame:
    """Add ``game_number``: each group's rows counted from 1 by (game_date, game_id).

    A group can hold a large share of all rows (the catch-all opponent id),
    so it is numbered in day buckets.  Rows per (group, day) are counted with
    a partial aggregate; a running sum over a group's days (one row per day)
    gives each day's offset; rows are then numbered within (group, day), a
    window no larger than one day's games of one team.
    """
    day = F.date_trunc("day", "game_date")
    rows = sides.withColumn("_day", day)
    per_day = rows.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(*keys, "_day", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_day").orderBy("game_date", "game_id")
    return (rows.join(offsets, [*keys, "_day"])
            .withColumn("game_number", (F.col("_offset") + F.row_number().over(within)).cast("int"))
            .drop("_day", "_offset"))


def team_game_log(schedule: DataFrame, teams: DataFrame) -> DataFrame:
    """Each team's completed games in date order, numbered from 1 per season."""
    sides = completed_sides(schedule)
    names = teams.select(F.col("team_id").alias("opponent_id"), F.col("display_name").alias("opponent_name"))
    return (number_games(sides).join(names, "opponent_id", "left")
            .select(*SEASON, "team_id", "game_number", "game_id", "game_date", "opponent_id",
                    "opponent_name", "is_home", "team_score", "opponent_score",
                    F.when(F.col("won"), F.lit("W")).otherwise(F.lit("L")).alias("result")))


def win_streaks(schedule: DataFrame) -> DataFrame:
    """Each team's current streak: kind, length and the date of its latest game.

    The latest side per team comes from a ``max_by`` aggregate.  The streak
    ends at the newest side of the other result, found by a second ``max_by``
    over those sides; the length is the number of sides newer than it, a
    filtered count.  All three are aggregates with map-side combining, so a
    team holding many sides is never gathered into one task.
    """
    sides = completed_sides(schedule).select(
        *SEASON, "team_id", "game_date", "game_id", F.coalesce("won", F.lit(False)).alias("won"))
    key = F.struct("game_date", "game_id")
    last = sides.groupBy(*SEASON, "team_id").agg(
        F.max_by(F.struct("won", "game_date"), key).alias("last"))
    with_last = sides.join(last, [*SEASON, "team_id"])
    breaks = (with_last.where(F.col("won") != F.col("last.won"))
              .groupBy(*SEASON, "team_id").agg(F.max(key).alias("break_at")))
    counted = (with_last.join(breaks, [*SEASON, "team_id"], "left")
               .where(F.col("break_at").isNull() | (key > F.col("break_at")))
               .groupBy(*SEASON, "team_id")
               .agg(F.count(F.lit(1)).alias("streak_length"), F.first("last").alias("last")))
    return counted.select(
        *SEASON, "team_id",
        F.when(F.col("last.won"), F.lit("W")).otherwise(F.lit("L")).alias("streak_kind"),
        F.col("streak_length").cast("int"), F.col("last.game_date").alias("last_game_date"))


COLLEY_SCHEMA = T.StructType([
    T.StructField("sport", T.StringType()), T.StructField("season", T.IntegerType()),
    T.StructField("team_id", T.LongType()), T.StructField("rating", T.DoubleType()),
])


def _solve_colley(pdf):
    import numpy as np
    import pandas as pd

    teams = np.unique(np.concatenate([pdf["team_id"].to_numpy(), pdf["opponent_id"].to_numpy()]))
    index = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    matrix = np.zeros((n, n))
    rhs = np.ones(n)
    i = pdf["team_id"].map(index).to_numpy()
    j = pdf["opponent_id"].map(index).to_numpy()
    games = pdf["games"].to_numpy(dtype=float)
    wins = pdf["wins"].to_numpy(dtype=float)
    np.add.at(matrix, (i, i), games)
    np.add.at(matrix, (i, j), -games)
    np.add.at(rhs, i, (wins - (games - wins)) / 2.0)
    matrix[np.diag_indices(n)] += 2.0
    rating = np.linalg.solve(matrix, rhs)
    return pd.DataFrame({"sport": pdf["sport"].iloc[0], "season": pdf["season"].iloc[0],
                         "team_id": teams.astype("int64"), "rating": rating})


def colley_ratings(schedule: DataFrame) -> DataFrame:
    """Colley ratings per sport and season, ranked from 1.

    Team i satisfies ``(2 + n_i) r_i - sum_j n_ij r_j = 1 + (w_i - l_i) / 2``.
    Spark first reduces the sides to one row per (team, opponent) pair with
    game and win counts; each season's system is then solved in one
    ``applyInPandas`` call.  Its input is bounded by the square of the number
    of teams in a season, not by the number of games or rows.
    """
    sides = completed_sides(schedule)
    pairs = sides.groupBy(*SEASON, "team_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
    ratings = pairs.groupBy(*SEASON).applyInPandas(_solve_colley, COLLEY_SCHEMA)
    # Equal ratings may differ in their last bits.
    order = Window.partitionBy(*SEASON).orderBy(F.desc(F.round("rating", 9)), "team_id")
    return ratings.withColumn("rank", F.row_number().over(order))


def scoring_summary(schedule: DataFrame) -> DataFrame:
    """Average scores, total and margin of completed games per sport and season."""
    games = st.completed_games(schedule).where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    hs, as_ = F.col("home_score"), F.col("away_score")
    return games.groupBy(*SEASON).agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(hs.cast("double")).alias("avg_home_score"),
        F.avg(as_.cast("double")).alias("avg_away_score"),
        F.avg((hs + as_).cast("double")).alias("avg_total"),
        F.avg(F.abs(hs - as_).cast("double")).alias("avg_margin"),
        F.count_if(F.col("status_type_detail") == "Final/OT").alias("overtime_games"))


def _home_games(schedule: DataFrame) -> DataFrame:
    return st.completed_games(schedule).where(~F.coalesce("neutral_site", F.lit(False)))


def home_attendance(schedule: DataFrame) -> DataFrame:
    """Home attendance per team and season at its completed non-neutral games."""
    return _home_games(schedule).groupBy(*SEASON, "home_id").agg(
        F.count(F.lit(1)).alias("home_games"),
        F.count("attendance").alias("reported"),
        F.avg(F.col("attendance").cast("double")).alias("avg_attendance"),
        F.max("attendance").alias("max_attendance"))


def home_advantage(schedule: DataFrame) -> DataFrame:
    """How often the home team wins at non-neutral venues, per sport and season."""
    counts = _home_games(schedule).groupBy(*SEASON).agg(
        F.count(F.lit(1)).alias("games"), F.count_if("home_winner").alias("home_wins"))
    return counts.withColumn("home_win_pct", rounded_ratio("home_wins", "games"))


def approx_score_quantiles(schedule: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact game count and approximate median and 90th percentile of total points."""
    games = st.completed_games(schedule).where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    total = F.col("home_score") + F.col("away_score")
    q = F.percentile_approx(total, [0.5, 0.9], accuracy)
    return (games.groupBy(*SEASON).agg(F.count(F.lit(1)).alias("games"), q.alias("q"))
            .select(*SEASON, "games", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def head_to_head(schedule: DataFrame) -> DataFrame:
    """Wins and losses of each team against each opponent in a season."""
    return (completed_sides(schedule)
            .groupBy(*SEASON, "team_id", "opponent_id")
            .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
            .withColumn("losses", F.col("games") - F.col("wins")))


def strength_of_schedule(schedule: DataFrame) -> DataFrame:
    """Mean overall win ratio of the opponents faced, per team and conference.

    The schedule is read once into per-pair totals (team, conference,
    opponent); team ratios come from summing those, and the mean over sides
    is a game-weighted sum over pairs.
    """
    pairs = _pairs(schedule, ("conference_id",))
    ratio = (pairs.groupBy(*SEASON, "team_id").agg(F.sum("games").alias("n"), F.sum("wins").alias("w"))
             .select(*SEASON, F.col("team_id").alias("opponent_id"), (F.col("w") / F.col("n")).alias("r")))
    return (pairs.join(ratio, [*SEASON, "opponent_id"], "left")
            .groupBy(*SEASON, "team_id", "conference_id")
            .agg(F.sum("games").alias("games"),
                 (F.sum(F.col("games") * F.coalesce("r", F.lit(0.0))) / F.sum("games")).alias("opp_win_ratio")))


def team_conference_changes(schedule: DataFrame) -> DataFrame:
    """Teams listed under several conferences in a season, or whose conferences
    differ from the previous season's."""
    sides = schedule.select(*SEASON, F.inline(F.array(
        F.struct(F.col("home_id").alias("team_id"), F.col("home_conference_id").alias("conference_id")),
        F.struct(F.col("away_id").alias("team_id"), F.col("away_conference_id").alias("conference_id")),
    )))
    ids = (sides.groupBy(*SEASON, "team_id")
           .agg(F.array_sort(F.collect_set("conference_id")).alias("conference_ids")))
    previous = ids.select("sport", (F.col("season") + 1).alias("season"), "team_id",
                          F.col("conference_ids").alias("previous_ids"))
    joined = ids.join(previous, [*SEASON, "team_id"], "left").withColumn(
        "previous_ids", F.coalesce("previous_ids", F.array().cast("array<bigint>")))
    changed = (F.size("conference_ids") > 1) | (
        (F.size("conference_ids") > 0) & (F.size("previous_ids") > 0)
        & (F.col("conference_ids") != F.col("previous_ids")))
    return joined.where(changed).select(*SEASON, "team_id", "conference_ids", "previous_ids")


def _pairs(schedule: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Completed sides reduced to one row per (season, team, [extra], opponent):
    games and wins.  Every later step of a rating joins this table, whose size
    is bounded by the square of the number of teams, not by the games."""
    return (completed_sides(schedule)
            .groupBy(*SEASON, "team_id", *extra, "opponent_id")
            .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins")))


def rpi_ratings(schedule: DataFrame) -> DataFrame:
    """Rating percentage index per team and season, ranked from 1.

    ``rpi = 0.25 wp + 0.5 owp + 0.25 oowp`` over completed sides (repeated
    rows count again, a side wins when its own flag is true):

    * ``wp``: the team's wins over its games;
    * ``owp``: over the team's sides, the mean of the opponent's win ratio
      with the opponent's games against this team left out (0.0 when none
      are left);
    * ``oowp``: over the team's sides, the mean of the opponent's ``owp``.

    The schedule is read once, into per-pair totals; the means over sides are
    game-weighted sums over pairs.  Ties in the index rounded to 9 decimals
    are ranked by team id.
    """
    pairs = _pairs(schedule)
    team = pairs.groupBy(*SEASON, "team_id").agg(F.sum("games").alias("n"), F.sum("wins").alias("w"))
    opp = team.select(*SEASON, F.col("team_id").alias("opponent_id"), F.col("n").alias("o_n"),
                      F.col("w").alias("o_w"))
    back = pairs.select(*SEASON, F.col("team_id").alias("opponent_id"), F.col("opponent_id").alias("team_id"),
                        F.col("games").alias("back_n"), F.col("wins").alias("back_w"))
    left = F.col("o_n") - F.col("back_n")
    ratio = F.when(left == 0, F.lit(0.0)).otherwise((F.col("o_w") - F.col("back_w")) / left)
    owp = (pairs.join(opp, [*SEASON, "opponent_id"]).join(back, [*SEASON, "team_id", "opponent_id"])
           .groupBy(*SEASON, "team_id")
           .agg((F.sum(F.col("games") * ratio) / F.sum("games")).alias("owp")))
    opp_owp = owp.select(*SEASON, F.col("team_id").alias("opponent_id"), F.col("owp").alias("o_owp"))
    oowp = (pairs.join(opp_owp, [*SEASON, "opponent_id"]).groupBy(*SEASON, "team_id")
            .agg((F.sum(F.col("games") * F.col("o_owp")) / F.sum("games")).alias("oowp")))
    wp = F.col("w") / F.col("n")
    rated = (team.join(owp, [*SEASON, "team_id"]).join(oowp, [*SEASON, "team_id"])
             .select(*SEASON, "team_id", F.col("n").alias("games"), F.col("w").alias("wins"),
                     wp.alias("wp"), "owp", "oowp")
             .withColumn("rpi", F.lit(0.25) * F.col("wp") + F.lit(0.5) * F.col("owp")
                         + F.lit(0.25) * F.col("oowp")))
    # Ranks compare the index at 9 decimals, so that sums taken in another
    # order cannot swap teams whose indexes differ only in the last bits.
    order = Window.partitionBy(*SEASON).orderBy(F.desc(F.round("rpi", 9)), "team_id")
    return rated.withColumn("rank", F.row_number().over(order))


PYTHAGOREAN_EXPONENT = 13.91  # the exponent commonly used for basketball points


def pythagorean_expectation(schedule: DataFrame, exponent: float = PYTHAGOREAN_EXPONENT) -> DataFrame:
    """Expected win ratio from points scored and allowed, against the actual one.

    Over completed sides with both scores: ``expected = 1 / (1 + (pa / pf) ** k)``
    (0.0 when the team scored no points), and ``luck = win_ratio - expected``.
    """
    sides = completed_sides(schedule).where(
        F.col("team_score").isNotNull() & F.col("opponent_score").isNotNull())
    totals = sides.groupBy(*SEASON, "team_id").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"),
        F.sum("team_score").alias("points_for"), F.sum("opponent_score").alias("points_against"))
    pf, pa = F.col("points_for").cast("double"), F.col("points_against").cast("double")
    expected = F.when(pf == 0, F.lit(0.0)).otherwise(
        F.lit(1.0) / (F.lit(1.0) + F.pow(pa / pf, F.lit(exponent))))
    return (totals.withColumn("win_ratio", F.col("wins").cast("double") / F.col("games").cast("double"))
            .withColumn("expected_win_ratio", expected)
            .withColumn("luck", F.col("win_ratio") - F.col("expected_win_ratio")))


def close_game_record(schedule: DataFrame, margin: int = 5) -> DataFrame:
    """Each team's record in completed games decided by ``margin`` points or fewer.

    Over completed sides with both scores; a side wins when its own flag is
    true.  Only teams with at least one such game appear.
    """
    sides = completed_sides(schedule).where(
        F.col("team_score").isNotNull() & F.col("opponent_score").isNotNull()
        & (F.abs(F.col("team_score") - F.col("opponent_score")) <= F.lit(margin)))
    counts = sides.groupBy(*SEASON, "team_id").agg(
        F.count(F.lit(1)).alias("close_games"), F.count_if("won").alias("close_wins"))
    return (counts.withColumn("close_losses", F.col("close_games") - F.col("close_wins"))
            .withColumn("close_display", F.concat(F.col("close_wins").cast("string"), F.lit("-"),
                                                  F.col("close_losses").cast("string")))
            .withColumn("close_win_pct", rounded_ratio("close_wins", "close_games")))


def game_margin_distribution(schedule: DataFrame, width: int = 5) -> DataFrame:
    """Completed games per sport, season and final-margin band of ``width`` points.

    Bands are ``[margin_from, margin_to]`` with ``margin_from`` a multiple of
    ``width``, so the first band holds margins 0 to ``width - 1``.  Repeated
    rows count again; rows without both scores are left out.
    """
    games = st.completed_games(schedule).where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    band = (F.floor(F.abs(F.col("home_score") - F.col("away_score")) / F.lit(width)) * F.lit(width)).cast("int")
    return (games.groupBy(*SEASON, band.alias("margin_from"))
            .agg(F.count(F.lit(1)).alias("games"))
            .withColumn("margin_to", (F.col("margin_from") + F.lit(width - 1)).cast("int"))
            .select(*SEASON, "margin_from", "margin_to", "games"))
