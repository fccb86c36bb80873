"""Season reports over the current schedule and its records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipoff.operators import conferences as conf
from tipoff.operators import forecasts, game_state, race, schedule_quality, seasons, seeding, splits
from tipoff.plans.standings_reports import current_schedule, schedule, season_records
from tipoff.session import read_table


def team_game_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.team_game_log(current_schedule(spark, tables_dir), read_table(spark, tables_dir, "teams"))


def win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.win_streaks(current_schedule(spark, tables_dir))


def colley_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.colley_ratings(current_schedule(spark, tables_dir))


def scoring_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.scoring_summary(current_schedule(spark, tables_dir))


def home_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.home_attendance(current_schedule(spark, tables_dir))


def home_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.home_advantage(current_schedule(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.approx_score_quantiles(current_schedule(spark, tables_dir))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.head_to_head(current_schedule(spark, tables_dir))


def strength_of_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.strength_of_schedule(current_schedule(spark, tables_dir))


def team_conference_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.team_conference_changes(current_schedule(spark, tables_dir))


def conference_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conf.conference_rank(season_records(spark, tables_dir)).select(
        "sport", "season", "conference_id", "team_id", "rank", "teams", "conf_win_pct", "win_pct")


def conference_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conf.conference_leaders(season_records(spark, tables_dir))


def conference_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conf.conference_summary(season_records(spark, tables_dir))


def non_conference_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conf.non_conference_record(season_records(spark, tables_dir))


def top_teams(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    return conf.top_teams(season_records(spark, tables_dir), k)


def schedule_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule_quality.anomalies(schedule(spark, tables_dir))


def duplicate_game_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule_quality.duplicate_rows(schedule(spark, tables_dir))


def conference_flag_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule_quality.conference_flag_mismatch(schedule(spark, tables_dir))


def team_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule_quality.team_name_mismatch(schedule(spark, tables_dir), read_table(spark, tables_dir, "teams"))


def snapshot_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule_quality.snapshot_status_counts(schedule(spark, tables_dir))


def approx_distinct_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule_quality.approx_distinct_games(schedule(spark, tables_dir))


def game_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_state.game_status_changes(schedule(spark, tables_dir))


def rpi_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.rpi_ratings(current_schedule(spark, tables_dir))


def pythagorean_expectation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.pythagorean_expectation(current_schedule(spark, tables_dir))


def close_game_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.close_game_record(current_schedule(spark, tables_dir))


def game_margin_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.game_margin_distribution(current_schedule(spark, tables_dir))


def conference_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race.conference_race(current_schedule(spark, tables_dir))


def conference_tournament_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seeding.tournament_seeds(current_schedule(spark, tables_dir))


def title_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seeding.title_odds(current_schedule(spark, tables_dir))


def record_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.record_splits(current_schedule(spark, tables_dir))


def booking_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.booking_conflicts(current_schedule(spark, tables_dir))


def game_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.game_forecasts(current_schedule(spark, tables_dir))
