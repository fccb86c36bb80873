"""Who wins a conference, and who plays whom in its tournament.

Games are first counted per pair of teams, so what a conference's task receives is bounded
by its teams and not by its games.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.operators import standings as st
from tipoff.operators.race import CONFERENCE, conference_games
from tipoff.operators.seasons import home_advantage

SEASON = ("sport", "season")
SIMULATIONS = 20_000


def split_ties(teams: Iterable[int], record: dict[int, float], against: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Order tied ``teams`` by their games against each other, best first.

    ``against`` has the wins and games of a team against another.  Teams that stay equal are compared
    anew among themselves, until a set no longer splits; it is then ordered by ``record``
    and team id.
    """
    def ratio(team: int) -> float:
        counts = [against.get((team, other), (0, 0)) for other in teams if other != team]
        games = sum(n for _, n in counts)
        return sum(w for w, _ in counts) / games if games else 0.0

    teams = list(teams)
    ratios = {team: ratio(team) for team in teams}
    if len(set(ratios.values())) == 1:
        return sorted(teams, key=lambda team: (-record[team], team))
    ordered = sorted(teams, key=lambda team: -ratios[team])
    return [team for _, tied in groupby(ordered, ratios.get) for team in split_ties(tied, record, against)]


def tournament_seeds(schedule: DataFrame) -> DataFrame:
    """Seed the teams of every conference from the current ``schedule``, postseason games left out.

    Teams are ordered by their conference ratio, and tied ones by :func:`split_ties`.  A team that is
    listed under two conferences is seeded in both, each time by the games it played under that one.
    """
    regular = schedule.where(~F.col("season_type").eqNullSafe(3))
    sides = st.team_games(st.game_columns(st.completed_games(regular), SEASON), SEASON)
    records = st.team_records(regular, SEASON).where("conference_id is not null")
    # The opponents of a team are those of its conference; all others drop out before the count is gathered.
    members = records.select(*CONFERENCE, F.col("team_id").alias("opponent_id"))
    pairs = (sides.groupBy(*CONFERENCE, "team_id", "opponent_id")
             .agg(F.count_if("won").alias("won"), F.count(F.lit(1)).alias("played"))
             .join(members, [*CONFERENCE, "opponent_id"], "left_semi")
             .groupBy(*CONFERENCE, "team_id").agg(F.collect_list(F.struct("opponent_id", "won", "played")).alias("against")))
    columns = ("team_id", "conf_display", "overall_display", "conf_win_pct", "win_pct")
    teams = records.select(*CONFERENCE, *columns).join(pairs, [*CONFERENCE, "team_id"], "left")

    def seed(rows: pd.DataFrame) -> pd.DataFrame:
        against = {(team, other["opponent_id"]): (other["won"], other["played"])
                   for team, others in zip(rows["team_id"], rows["against"]) if others is not None for other in others}
        record = dict(zip(rows["team_id"], rows["win_pct"]))
        order = [team for _, tied in sorted(rows.groupby("conf_win_pct")["team_id"], key=lambda tie: -tie[0])
                 for team in split_ties(tied, record, against)]
        seeds = {team: place for place, team in enumerate(order, 1)}
        return rows.assign(seed=rows["team_id"].map(seeds))[list(names)]

    names = (*CONFERENCE, "seed", *columns)
    return teams.groupBy(*CONFERENCE).applyInPandas(
        seed, "sport string, season int, conference_id long, seed int, team_id long, conf_display string, "
              "overall_display string, conf_win_pct double, win_pct double")


def simulated_titles(pairs: pd.DataFrame) -> pd.DataFrame:
    """Each team's expected wins and chance of the best ratio, from the counted games of one conference."""
    teams = np.union1d(pairs["home_id"], pairs["away_id"])
    home, away = np.searchsorted(teams, pairs["home_id"]), np.searchsorted(teams, pairs["away_id"])
    size = len(teams)
    games, wins, expected = (np.zeros(size) for _ in range(3))
    for side, won, chance in ((home, "home_wins", pairs["chance"]), (away, "away_wins", 1 - pairs["chance"])):
        np.add.at(games, side, pairs["played"] + pairs["left"])
        np.add.at(wins, side, pairs[won])
        np.add.at(expected, side, pairs[won] + chance * pairs["left"])
    key = tuple(pairs[name].iloc[0] for name in CONFERENCE)
    # The same conference always draws the same games, also when its task is run again.
    random = np.random.default_rng(crc32(repr([str(part) for part in key]).encode()))
    ends = np.repeat(wins[:, None], SIMULATIONS, 1)
    for h, a, left, chance in zip(home, away, pairs["left"], pairs["chance"]):
        if left:
            won = random.binomial(left, chance, SIMULATIONS)
            ends[h] += won
            ends[a] += left - won
    ratios = ends / games[:, None]
    best = ratios == ratios.max(0)
    return pd.DataFrame({**dict(zip(CONFERENCE, key)), "team_id": teams, "expected_conf_wins": expected,
                         "title_odds": (best / best.sum(0)).mean(1)})


def title_odds(schedule: DataFrame) -> DataFrame:
    """Each team's chance to finish first in its conference, shared where several do.

    The games left are drawn ``SIMULATIONS`` times, which leaves a standard error of at most 0.004.  The home
    side wins as often as home teams did in that season so far, and half the games at neutral venues.
    """
    neutral = F.coalesce("neutral_site", F.lit(False))
    pairs = (conference_games(schedule).groupBy(*CONFERENCE, "home_id", "away_id", neutral.alias("neutral"))
             .agg(F.count_if("played").alias("played"), F.count_if("left").alias("left"),
                  F.count_if(F.col("played") & F.col("home_winner")).alias("home_wins"),
                  F.count_if(F.col("played") & F.col("away_winner")).alias("away_wins")))
    edge = home_advantage(schedule).select(*SEASON, (F.col("home_wins") / F.col("games")).alias("edge"))
    chance = F.when(F.col("neutral"), 0.5).otherwise(F.coalesce("edge", F.lit(0.5)))
    return (pairs.join(edge, list(SEASON), "left").withColumn("chance", chance).drop("neutral", "edge")
            .groupBy(*CONFERENCE).applyInPandas(simulated_titles, (
                "sport string, season int, conference_id long, team_id long, expected_conf_wins double, title_odds double")))
