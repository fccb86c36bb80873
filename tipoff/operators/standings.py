"""Standings: completed games become ranked win-loss records.

Every function takes the partition keys of the records, the snapshot keys
``(sport, season, snapshot_ts)`` by default, so the same plan serves one
season file or a whole landed history.  The plan is one scan per game side,
a partial and a final hash aggregate on (keys, team, conference), and a
per-snapshot ordering of the few resulting records.

Counting rules:

* a false or null completed flag drops the game; repeated rows count again;
* each side reads its own winner flag; anything that is not a win is a loss;
* a conference game has two non-null, equal conference ids;
* the conference is part of the record key, so a team listed under two
  conferences has two records, and a null conference is its own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipoff.functions import losses, record_display, rounded_ratio, safe_ratio
from tipoff.sources.schedule import GAME_COLUMNS, SNAPSHOT_KEYS

TEAM_GAME_COLUMNS = ("game_id", "team_id", "opponent_id", "is_home", "won",
                     "conference_id", "opponent_conference_id")
INDICATORS = ("wins", "home_wins", "road_wins", "conf_wins", "home_games", "road_games", "conf_games")
COUNT_COLUMNS = (*INDICATORS, "total_games")
LOSS_COLUMNS = ("losses", "home_losses", "road_losses", "conf_losses")
DISPLAY_COLUMNS = ("overall_display", "home_display", "road_display", "conf_display")
RATIO_COLUMNS = ("win_pct", "conf_win_pct")
RECORD_COLUMNS = ("team_id", "conference_id", *COUNT_COLUMNS, *LOSS_COLUMNS, *DISPLAY_COLUMNS,
                  *RATIO_COLUMNS)


def completed_games(schedule: DataFrame) -> DataFrame:
    """Rows whose completed flag is true; false and null both drop the row."""
    return schedule.where(F.col("status_type_completed"))


def game_columns(games: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS) -> DataFrame:
    """The keys and the seven game columns the standings read."""
    return games.select(*keys, *GAME_COLUMNS)


def _side(games: DataFrame, keys: Sequence[str], side: str, other: str, is_home: bool) -> DataFrame:
    return games.select(
        *keys,
        "game_id",
        F.col(f"{side}_id").alias("team_id"),
        F.col(f"{other}_id").alias("opponent_id"),
        F.lit(is_home).alias("is_home"),
        F.col(f"{side}_winner").alias("won"),
        F.col(f"{side}_conference_id").alias("conference_id"),
        F.col(f"{other}_conference_id").alias("opponent_conference_id"),
    )


def home_side(games: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS) -> DataFrame:
    """Each game seen from the home team, with the home team's own winner flag."""
    return _side(games, keys, "home", "away", True)


def away_side(games: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS) -> DataFrame:
    """Each game seen from the away team, with the away team's own winner flag."""
    return _side(games, keys, "away", "home", False)


def team_games(games: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS) -> DataFrame:
    """Two team rows per completed game, without deduplication.

    A union of the two sides rather than one generator: Catalyst pushes a
    conference filter on the result into both scans, and each scan reads
    only the columns of its own side.
    """
    return home_side(games, keys).unionByName(away_side(games, keys))


def unpivot_sides(games: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS) -> DataFrame:
    """The two team rows of every game from one scan, for record counting.

    A generator over a two-element array reads the schedule once; it is the
    plan for all-conference records, where no conference filter could be
    pushed into the scans of a union.  Only the columns the records read
    are kept.
    """
    def side(me: str, other: str, is_home: bool) -> Column:
        return F.struct(
            F.col(f"{me}_id").alias("team_id"),
            F.lit(is_home).alias("is_home"),
            F.col(f"{me}_winner").alias("won"),
            F.col(f"{me}_conference_id").alias("conference_id"),
            F.col(f"{other}_conference_id").alias("opponent_conference_id"),
        )
    return games.select(*keys, F.inline(F.array(side("home", "away", True), side("away", "home", False))))


def conference_game_flag() -> Column:
    """True for two non-null equal conference ids, null when either is null."""
    return F.col("conference_id") == F.col("opponent_conference_id")


def with_conference_game_flag(team_rows: DataFrame) -> DataFrame:
    return team_rows.withColumn("is_conf_game", conference_game_flag())


def indicator_conditions() -> dict[str, Column]:
    won, home, conf = F.col("won"), F.col("is_home"), F.col("is_conf_game")
    return {
        "wins": won,
        "home_wins": won & home,
        "road_wins": won & ~home,
        "conf_wins": won & conf,
        "home_games": home,
        "road_games": ~home,
        "conf_games": conf,
    }


def with_outcome_indicators(flagged: DataFrame) -> DataFrame:
    """Seven 0/1 tinyint indicators in three-valued logic (null stays null)."""
    return flagged.withColumns({n: c.cast("tinyint") for n, c in indicator_conditions().items()})


def team_totals(team_rows: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS,
                with_total: bool = True) -> DataFrame:
    """Per (keys, team, conference): the seven indicator sums and the row count.

    ``count_if`` is the indicator sum with nulls ignored and is 0 for an
    all-null group.  It runs as a partial aggregate before the shuffle, so a
    team holding a large share of all rows is combined on the map side.
    """
    conds = indicator_conditions()
    aggs = [F.count_if(c).alias(n) for n, c in conds.items()]
    if with_total:
        aggs.append(F.count(F.lit(1)).alias("total_games"))
    return (team_rows.transform(with_conference_game_flag)
            .groupBy(*keys, "team_id", "conference_id").agg(*aggs))


def team_game_count(team_rows: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS) -> DataFrame:
    """Rows per (keys, team, conference), counting games with a null result."""
    return team_rows.groupBy(*keys, "team_id", "conference_id").agg(
        F.count(F.lit(1)).alias("total_games"))


def with_losses(totals: DataFrame) -> DataFrame:
    return totals.withColumns({
        "losses": losses("total_games", "wins"),
        "home_losses": losses("home_games", "home_wins"),
        "road_losses": losses("road_games", "road_wins"),
        "conf_losses": losses("conf_games", "conf_wins"),
    })


def with_displays(records: DataFrame) -> DataFrame:
    return records.withColumns({
        "overall_display": record_display("wins", "losses"),
        "home_display": record_display("home_wins", "home_losses"),
        "road_display": record_display("road_wins", "road_losses"),
        "conf_display": record_display("conf_wins", "conf_losses"),
    })


def with_safe_ratios(records: DataFrame) -> DataFrame:
    """Unrounded ratios ``win_ratio`` and ``conf_win_ratio``."""
    return records.withColumns({
        "win_ratio": safe_ratio("wins", "total_games"),
        "conf_win_ratio": safe_ratio("conf_wins", "conf_games"),
    })


def with_rounded_ratios(records: DataFrame) -> DataFrame:
    """``win_pct`` and ``conf_win_pct`` rounded to 3 places, half to even."""
    return records.withColumns({
        "win_pct": rounded_ratio("wins", "total_games"),
        "conf_win_pct": rounded_ratio("conf_wins", "conf_games"),
    })


def records_from_team_games(team_rows: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS) -> DataFrame:
    """The 20 record columns, after the keys, for every (keys, team, conference)."""
    return (team_totals(team_rows, keys)
            .transform(with_losses)
            .transform(with_displays)
            .transform(with_rounded_ratios)
            .select(*keys, *RECORD_COLUMNS))


def team_records(schedule: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS,
                 conference_id: int | None = None) -> DataFrame:
    """Records of every team and conference, or of one conference's teams.

    The conference filter applies to the team, not the game: games against
    teams of other conferences, or of none, stay in each record.
    """
    games = game_columns(completed_games(schedule), keys)
    if conference_id is None:
        return records_from_team_games(unpivot_sides(games, keys), keys)
    rows = team_games(games, keys).where(F.col("conference_id") == F.lit(conference_id))
    return records_from_team_games(rows, keys)


def conference_filter(records: DataFrame, conference_id: int) -> DataFrame:
    """Keep the records of one conference; a null conference never matches."""
    return records.where(F.col("conference_id") == F.lit(conference_id))


def standings_window(keys: Sequence[str]) -> Window:
    """Order of a standings table: conference ratio, then overall ratio, both
    descending, then team id and conference id (null last) as tie-breakers."""
    return Window.partitionBy(*keys).orderBy(
        F.desc("conf_win_pct"), F.desc("win_pct"), F.asc("team_id"), F.asc_nulls_last("conference_id"))


def with_position(records: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS) -> DataFrame:
    """Number the records of each partition from 1 in standings order.

    The window holds the records of one snapshot: a few hundred rows,
    however many games the schedule has.
    """
    return records.withColumn("position", F.row_number().over(standings_window(keys)))


def standings(schedule: DataFrame, conference_id: int = 10,
              keys: Sequence[str] = SNAPSHOT_KEYS) -> DataFrame:
    """Ranked records of one conference's teams for every partition of ``keys``."""
    return with_position(team_records(schedule, keys, conference_id), keys).select(
        *keys, *RECORD_COLUMNS, "position")
