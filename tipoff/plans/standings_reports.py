"""Standings reports over the landed schedule table.

Every function reads ``game_schedule`` from ``tables_dir`` and returns a
lazy DataFrame; nothing is collected.  Per-snapshot reports keep the
snapshot keys ``(sport, season, snapshot_ts)``; season reports use each
season's newest snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators import standings as st
from tipoff.operators.snapshots import latest_schedule_snapshot
from tipoff.session import read_table, table_path
from tipoff.sources.schedule import SNAPSHOT_KEYS, read_schedule, scan_schedule

KEYS = list(SNAPSHOT_KEYS)
SEASON_KEYS = ["sport", "season"]


def schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_schedule(spark, table_path(tables_dir, "game_schedule"))


def current_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each sport and season's newest schedule snapshot."""
    return latest_schedule_snapshot(schedule(spark, tables_dir))


def scan_schedule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_schedule(schedule(spark, tables_dir))


def completed_games_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.completed_games(schedule(spark, tables_dir))


def _games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.game_columns(st.completed_games(scan_schedule(schedule(spark, tables_dir))), KEYS)


def game_columns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _games(spark, tables_dir)


def home_side_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.home_side(_games(spark, tables_dir), KEYS)


def away_side_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.away_side(_games(spark, tables_dir), KEYS)


def team_games_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.team_games(_games(spark, tables_dir), KEYS)


def conference_game_flag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.with_conference_game_flag(team_games_report(spark, tables_dir))


def outcome_indicators_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.with_outcome_indicators(conference_game_flag_report(spark, tables_dir))


def team_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.team_totals(team_games_report(spark, tables_dir), KEYS, with_total=False)


def team_game_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.team_game_count(team_games_report(spark, tables_dir), KEYS)


def _totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.team_totals(st.unpivot_sides(_games(spark, tables_dir), KEYS), KEYS)


def losses_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.with_losses(_totals(spark, tables_dir)).select(
        *KEYS, "team_id", "conference_id", *st.LOSS_COLUMNS)


def safe_ratio_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.with_safe_ratios(_totals(spark, tables_dir)).select(
        *KEYS, "team_id", "conference_id", "win_ratio", "conf_win_ratio")


def round_ratio_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.with_rounded_ratios(_totals(spark, tables_dir)).select(
        *KEYS, "team_id", "conference_id", *st.RATIO_COLUMNS)


def record_display_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.with_displays(st.with_losses(_totals(spark, tables_dir))).select(
        *KEYS, "team_id", "conference_id", *st.DISPLAY_COLUMNS)


def standings_all_conferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every team under every conference it was listed with, per snapshot."""
    return st.team_records(scan_schedule(schedule(spark, tables_dir)), KEYS)


def conference_filter_report(spark: SparkSession, tables_dir: str, conference_id: int = 10) -> DataFrame:
    return st.conference_filter(standings_all_conferences(spark, tables_dir), conference_id)


def standings_report(spark: SparkSession, tables_dir: str, conference_id: int = 10) -> DataFrame:
    """Ranked records of one conference for every snapshot of every sport and season."""
    return st.standings(scan_schedule(schedule(spark, tables_dir)), conference_id, KEYS)


def standings_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = standings_all_conferences(spark, tables_dir)
    return st.with_position(records, KEYS).select(
        *KEYS, "position", "team_id", "conference_id", "conf_win_pct", "win_pct")


def latest_schedule_snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_schedule(spark, tables_dir)


def season_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every team and conference from each season's newest snapshot."""
    return st.team_records(scan_schedule(current_schedule(spark, tables_dir)), SEASON_KEYS)


def season_standings_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_records(spark, tables_dir)


def standings_with_names(spark: SparkSession, tables_dir: str, conference_id: int = 10) -> DataFrame:
    """One conference's current standings with team and conference names.

    The records are few (teams of one conference per season), the name
    tables are fixed lists; both joins are left joins, so no record is lost.
    """
    records = st.conference_filter(season_records(spark, tables_dir), conference_id)
    ranked = st.with_position(records, SEASON_KEYS)
    teams = read_table(spark, tables_dir, "teams").select("team_id", "display_name", "abbreviation")
    confs = read_table(spark, tables_dir, "conferences").select(
        "conference_id", F.col("short_name").alias("conference_short_name"),
        F.col("name").alias("conference_name"))
    return (ranked.join(teams, "team_id", "left").join(confs, "conference_id", "left")
            .select(*SEASON_KEYS, "team_id", "conference_id", "display_name", "abbreviation",
                    "conference_short_name", "conference_name", "overall_display", "conf_display",
                    "win_pct", "conf_win_pct", "position"))
