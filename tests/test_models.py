"""Tests for models that cannot be expressed in SQL, using brute-force NumPy references or held-out accuracy."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, rand, when

from scorebook.models import (
    anomalies,
    forecasts,
    ratings,
    roles,
    run_values,
    sketches,
    skill,
)
from scorebook.operators import joins
from scorebook.plans.facts import pitching_season_to_date
from scorebook.schemas import BATTING_LOG, DIM_GAMES, PITCHING_LOG
from scorebook.sources.tables import read_tables
from scorebook.transforms.roles import BATTING, PITCHING
from tests.builders import DEFAULT_GAME_DATE, make_df, make_game, make_log_line, values
from tests.comparison import connect_duckdb

TEAM_RESULTS_SQL = """
    SELECT year(game_date) AS season, date_trunc('month', game_date)::DATE AS month_start,
           unnest([home_team_id, away_team_id]) AS team, unnest([away_team_id, home_team_id]) AS opponent,
           unnest([home_score - away_score, away_score - home_score]) AS margin
    FROM dim_games WHERE home_team_id <> away_team_id
"""
BATTING_LINES_SQL = """
    SELECT *, year(game_date) AS season, ab::BIGINT + bb AS pa FROM batting_log SEMI JOIN dim_games USING (game_id)
"""
VALID_BATTING_LINES_SQL = f"{BATTING_LINES_SQL} WHERE pa > 0 AND hits BETWEEN 0 AND pa"
PLAYER_SEASON_KEY = ["player_id", "season"]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query(data_dir: str, sql: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(sql).df()


def rmse(predicted, actual) -> float:
    return float(np.sqrt(((predicted - actual) ** 2).mean()))


def test_strength_ratings_match_the_linear_system_solution(spark, data_dir):
    expected = {}
    for season, results in query(data_dir, TEAM_RESULTS_SQL).groupby("season"):
        matchups = pd.crosstab(results.team, results.opponent)
        coefficients = np.diag(matchups.sum(axis=1) + 10) - matchups.to_numpy()
        solution = np.linalg.solve(
            coefficients, 1000 + 10 * results.groupby("team").margin.sum()
        )
        expected |= {
            (season, team): rating for team, rating in zip(matchups.index, solution)
        }
    actual = {
        row[:2]: row[-1]
        for row in values(ratings.team_strength_ratings(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.0005)


def test_strength_ratings_converge_on_a_chain_with_negative_ratings(spark):
    games = [
        make_game(30 * t + n, home_team_id=t, away_team_id=t + 1, home_score=40)
        for t in range(6)
        for n in range(30)
    ]
    matchups = 30 * (np.eye(7, k=1) + np.eye(7, k=-1))
    margins = 30 * 37 * np.array([1, 0, 0, 0, 0, 0, -1])
    expected = np.linalg.solve(
        np.diag(matchups.sum(axis=1) + 10) - matchups, 1000 + 10 * margins
    )
    actual = values(
        ratings.compute_strength_ratings(make_df(DIM_GAMES, games)), "team_id", "rating"
    )
    assert expected.min() < 0 and [rating for _, rating in actual] == pytest.approx(
        expected, rel=0.0005
    )


@pytest.mark.parametrize(
    ("folder", "broadcast_rows"),
    [("medium_dir", joins.BROADCAST_ROWS), ("awkward_dir", -1)],
)
def test_elo_ratings_match_sequential_monthly_updates(
    request, spark, monkeypatch, folder, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    data_dir = request.getfixturevalue(folder)
    team_ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for month, results in query(data_dir, TEAM_RESULTS_SQL).groupby("month_start"):
        rating_diff = results.opponent.map(team_ratings) - results.team.map(
            team_ratings
        )
        residuals = (np.sign(results.margin) + 1) / 2 - 1 / (
            1 + 10 ** (rating_diff / 400)
        )
        for team, team_residuals in residuals.groupby(results.team):
            team_ratings[team] += (
                8 * min(1, 30 / len(team_residuals)) * team_residuals.sum()
            )
            expected[team, month.date(), len(team_residuals)] = team_ratings[team]
    actual = {
        row[:3]: row[3] for row in values(ratings.team_elo_ratings(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=1e-12)


def test_opponent_adjustment_matches_reference_after_ten_iterations(spark, data_dir):
    expected = {}
    for season, lines in query(data_dir, VALID_BATTING_LINES_SQL).groupby("season"):
        league_avg = lines.hits.sum() / lines.pa.sum()

        def estimate_factor(key, other_factor):
            hits = lines.hits.astype(float).groupby(key)
            expected_hits = (league_avg * lines.pa * other_factor).groupby(key)
            return (hits.transform("sum") + 25) / (expected_hits.transform("sum") + 25)

        opponent_factor = 1.0
        for _ in range(10):
            batter_factor = estimate_factor(lines.player_id, opponent_factor)
            opponent_factor = estimate_factor(lines.opposing_team_id, batter_factor)
        expected |= {
            (player, season): league_avg * factor
            for player, factor in zip(lines.player_id, batter_factor)
        }
    actual = {
        row[:2]: row[-1]
        for row in values(skill.opponent_adjusted_batting(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=1e-9)


def test_distinct_player_estimates_are_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT team_id, year(game_date) AS season, count(*), count(DISTINCT player_id)
           FROM (FROM batting_log UNION ALL BY NAME FROM pitching_log) GROUP BY CUBE (team_id, season)"""
    )
    estimated = {
        row[:3]: row[3]
        for row in values(sketches.approx_distinct_players(spark, data_dir))
    }
    assert estimated == pytest.approx(
        {row[:3]: row[3] for row in exact.fetchall()}, rel=0.03, abs=1
    )


def test_era_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    eras = pitching_season_to_date(spark, data_dir).dropna(subset="era").toPandas()
    eras_by_month = dict(
        list(eras.era.groupby(eras.game_date.map(lambda day: day.replace(day=1))))
    )
    quantiles = values(sketches.approx_era_quantiles(spark, data_dir))
    assert [row[:2] for row in quantiles] == [
        (month, percent) for month in eras_by_month for percent in (5, 25, 50, 75, 95)
    ]
    for month, percent, observations, era in quantiles:
        min_rank = (eras_by_month[month] < era).sum() + 1
        max_rank = (eras_by_month[month] <= era).sum()
        tolerance = 0.005 * observations + 1
        assert observations == len(eras_by_month[month]) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= observations * percent / 100 <= max_rank + tolerance
        )


def test_similar_seasons_are_the_exact_nearest_neighbours(spark, data_dir):
    stats = list(skill.PROFILE_STATS)
    lines = (
        query(data_dir, BATTING_LINES_SQL)
        .dropna(subset=["pa", *stats])
        .astype(dict.fromkeys(["pa", *stats], float))
    )
    totals = lines.groupby(PLAYER_SEASON_KEY)[["pa", *stats]].sum().query("pa >= 50")
    profiles = totals[stats].div(totals.pa, axis=0)
    points = profiles.to_numpy()
    players = profiles.index.get_level_values("player_id").to_numpy()
    index_by_key = {key: index for index, key in enumerate(profiles.index)}
    actual = values(skill.similar_batting_seasons(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*key, rank) for key in index_by_key for rank in range(1, 6)
    ]
    assert len({(row[:2], row[3:5]) for row in actual}) == len(actual)
    for player, season, rank, similar_player, similar_season, distance in actual:
        distances = np.linalg.norm(
            points - points[index_by_key[player, season]], axis=1
        )
        assert similar_player != player
        assert distance == pytest.approx(
            distances[index_by_key[similar_player, similar_season]]
        )
        assert distance == pytest.approx(
            np.sort(distances[players != player])[rank - 1]
        )


def test_bootstrap_intervals_match_reference_regardless_of_row_order(spark, data_dir):
    intervals = values(skill.batting_average_intervals(spark, data_dir))
    batting_df, games_df = read_tables(spark, data_dir, BATTING_LOG, DIM_GAMES)
    assert (
        values(
            skill.bootstrap_average_intervals(
                batting_df.repartition(5).sortWithinPartitions(rand(1)), games_df
            )
        )
        == intervals
    )

    seasons = {
        key: lines
        for key, lines in query(data_dir, VALID_BATTING_LINES_SQL).groupby(
            PLAYER_SEASON_KEY
        )
        if len(lines) >= 20
    }
    assert [row[:3] for row in intervals] == [
        (*key, len(lines)) for key, lines in seasons.items()
    ]
    rng = np.random.default_rng(0)
    num_within_bounds = 0
    for player, season, count, average, low, high in intervals:
        hits, pa = seasons[player, season][["hits", "pa"]].to_numpy(float).T
        sample_indices = rng.integers(count, size=(3000, count))
        bounds = np.percentile(
            hits[sample_indices].sum(axis=1) / pa[sample_indices].sum(axis=1),
            [2, 9, 91, 98],
        )
        assert average == pytest.approx(hits.sum() / pa.sum()) and 0 <= low <= high <= 1
        num_within_bounds += (
            bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
        )
    assert num_within_bounds >= 0.97 * len(intervals)


def test_run_values_equal_least_squares(spark, medium_dir):
    team_game_totals = query(
        medium_dir,
        f"""SELECT 1, sum(hits - doubles - triples - hr), sum(doubles), sum(triples), sum(hr), sum(bb), sum(sb),
                   sum(ab - hits), sum(runs)
            FROM ({BATTING_LINES_SQL}) GROUP BY game_id, is_home
            HAVING count(*) = count(ab + runs + hits + doubles + triples + hr + bb + sb) FILTER (
                least(runs, doubles, triples, hr, bb, sb) >= 0 AND hits BETWEEN doubles + triples + hr AND ab)""",
    ).to_numpy(float)
    fitted = values(run_values.run_value_weights(spark, medium_dir))
    expected = dict(
        zip(
            run_values.TERMS,
            np.linalg.lstsq(team_game_totals[:, :-1], team_game_totals[:, -1])[0],
        )
    )
    assert {term: weight for term, weight, _ in fitted} == pytest.approx(
        expected, rel=1e-9
    )
    assert {observations for _, _, observations in fitted} == {len(team_game_totals)}


def test_run_values_are_null_when_features_are_collinear(spark, small_dir):
    batting_df, games_df = read_tables(spark, small_dir, BATTING_LOG, DIM_GAMES)
    assert (
        values(
            run_values.fit_run_values(
                batting_df.withColumn("sb", batting_df.bb), games_df
            ),
            "weight",
        )
        == [None] * 8
    )


def test_role_clusters_converge_with_inertia_no_worse_than_a_tertile_split(
    spark, data_dir
):
    seasons = (
        roles.pitcher_role_clusters(spark, data_dir)
        .toPandas()
        .sort_values(["mean_pitches", *PLAYER_SEASON_KEY])
    )
    expected = query(
        data_dir,
        """SELECT player_id, year(game_date) AS season, count(*) AS games, avg(pitches) AS mean_pitches,
                  avg(k) AS mean_k, avg(bb) AS mean_bb
           FROM pitching_log WHERE pitches BETWEEN 1 AND 200 AND k >= 0 AND bb >= 0
           GROUP BY ALL HAVING games >= 5 ORDER BY mean_pitches, player_id, season""",
    )
    np.testing.assert_allclose(
        seasons[expected.columns].to_numpy(float), expected.to_numpy(float)
    )
    points = seasons[list(roles.FEATURES)] / seasons[list(roles.FEATURES)].std(ddof=0)
    centroids = points.groupby(seasons.role).mean()
    nearest_cluster = (
        np.linalg.norm(
            points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).argmin(axis=1)
        + 1
    )

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert (
        list(centroids.index) == [1, 2, 3]
        and centroids.mean_pitches.is_monotonic_decreasing
    )
    assert (nearest_cluster == seasons.role).mean() >= 0.99
    assert compute_inertia(seasons.role) <= compute_inertia(
        np.arange(len(points)) * 3 // len(points)
    )


@pytest.mark.parametrize(
    "strikeouts", [[1], [1, 1, 1], [1, 1, 1, 5], [1, 1, 1, 1, 2, 9], [0, 1, 2, 3]]
)
def test_clustering_returns_three_roles_unless_there_are_fewer_distinct_points(
    spark, strikeouts
):
    lines = [
        make_log_line(player, n, pitches=20, k=k, bb=1)
        for player, k in enumerate(strikeouts)
        for n in range(5)
    ]
    actual = values(roles.cluster_roles(make_df(PITCHING_LOG, lines)), "role")
    assert set(actual) == set(range(1, min(len(set(strikeouts)), 3) + 1))


def assert_forecast_unchanged(forecast_df, perturbed_df, *columns: str) -> None:
    before, after = (
        {row[:-1]: row[-1] for row in values(df, *columns)}
        for df in (forecast_df, perturbed_df)
    )
    assert before and after == pytest.approx(before, rel=1e-6)


def perturb_from_date(df, start_date: date, *columns: str):
    """Overwrite the given columns with a constant for rows on or after `start_date`."""
    return df.withColumns(
        {
            name: when(df.game_date >= start_date, 2).otherwise(df[name])
            for name in columns
        }
    )


def test_home_win_model_beats_the_base_rate_without_data_leakage(spark, medium_dir):
    games_df, batting_df, pitching_df = read_tables(
        spark, medium_dir, DIM_GAMES, BATTING_LOG, PITCHING_LOG
    )
    forecast_df = forecasts.predict_home_win(spark, medium_dir)
    assert values(forecast_df, "game_id") == values(
        games_df.where("year(game_date) >= 2024"), "game_id"
    )
    test_games = forecast_df.dropna(subset="home_won").toPandas()
    train_games = query(
        medium_dir,
        "FROM dim_games WHERE year(game_date) < 2024 AND home_score <> away_score",
    )

    def log_loss(probability) -> float:
        return -np.log(
            np.where(test_games.home_won, probability, 1 - probability)
        ).mean()

    assert log_loss(test_games.win_probability) < log_loss(
        (train_games.home_score > train_games.away_score).mean()
    )
    cutoff = test_games.game_date.mode()[0]
    perturbed_inputs = (
        perturb_from_date(games_df, cutoff, "home_score"),
        perturb_from_date(batting_df, cutoff, "hits"),
        perturb_from_date(pitching_df, cutoff, "k"),
    )
    perturbed_df = forecasts.predict_home_wins(*perturbed_inputs)
    through_cutoff = col("game_date") <= cutoff
    assert_forecast_unchanged(
        forecast_df.where(through_cutoff),
        perturbed_df.where(through_cutoff),
        "game_id",
        "win_probability",
    )


def test_strikeout_forecast_beats_the_running_mean_without_data_leakage(
    spark, medium_dir
):
    forecast_df = forecasts.forecast_pitcher_strikeouts(spark, medium_dir)
    scored = forecast_df.toPandas().sort_values(["player_id", "game_id"])
    baseline = query(
        medium_dir,
        """SELECT coalesce(avg(k) OVER (PARTITION BY player_id ORDER BY game_date
                                        RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
                           avg(k) FILTER (year(game_date) < 2024) OVER ()) AS k
           FROM pitching_log WHERE k >= 0 QUALIFY year(game_date) >= 2024 ORDER BY player_id, game_id""",
    )
    np.testing.assert_allclose(scored.baseline_k, baseline.k)
    assert (scored.expected_k >= 0).all() and rmse(scored.expected_k, scored.k) < rmse(
        scored.baseline_k, scored.k
    )

    pitching_df, batting_df = read_tables(spark, medium_dir, PITCHING_LOG, BATTING_LOG)
    cutoff = scored.game_date.mode()[0]
    perturbed_df = forecasts.forecast_strikeouts(
        perturb_from_date(pitching_df, cutoff, "ip"),
        batting_df.where(batting_df.game_date < cutoff),
    )
    through_cutoff = col("game_date") <= cutoff
    assert_forecast_unchanged(
        forecast_df.where(through_cutoff),
        perturbed_df.where(through_cutoff),
        "player_id",
        "game_id",
        "expected_k",
    )


def test_forecasts_ignore_earlier_lines_from_the_same_resumed_game(spark, small_dir):
    games_df, batting_df, pitching_df = read_tables(
        spark, small_dir, DIM_GAMES, BATTING_LOG, PITCHING_LOG
    )
    games_df = games_df.union(make_df(DIM_GAMES, [make_game(-1)]))
    pitching_df = pitching_df.union(
        make_df(
            PITCHING_LOG,
            [make_log_line(-1, -1, k=9, team_id=2, opposing_team_id=1, is_home=0)],
        )
    )
    stats = {"ab": 9, "hits": 4, "doubles": 0, "triples": 0, "hr": 4, "bb": 0, "k": 5}

    def forecast_with_extra_lines(game_id: int, game_date: date) -> list[float]:
        log_df = batting_df.union(
            make_df(
                BATTING_LOG,
                [make_log_line(-n, game_id, game_date, **stats) for n in range(1, 10)],
            )
        )
        probabilities_df = forecasts.predict_home_wins(
            games_df, log_df, pitching_df
        ).where("game_id = -1")
        strikeouts_df = forecasts.forecast_strikeouts(pitching_df, log_df).where(
            "game_id = -1"
        )
        return values(probabilities_df, "win_probability") + values(
            strikeouts_df, "expected_k"
        )

    previous_day = DEFAULT_GAME_DATE - timedelta(1)
    baseline = forecast_with_extra_lines(-1, DEFAULT_GAME_DATE)
    assert forecast_with_extra_lines(-1, previous_day) == pytest.approx(baseline)
    assert not np.isclose(forecast_with_extra_lines(-2, previous_day), baseline).any()


def test_slugging_projection_beats_both_baselines_without_data_leakage(
    spark, medium_dir
):
    forecast_df = forecasts.project_next_season_slugging(spark, medium_dir)
    lines = query(
        medium_dir,
        f"SELECT *, hits + doubles + 2 * triples + 3 * hr AS bases FROM ({VALID_BATTING_LINES_SQL})",
    )
    totals = (
        lines.dropna(subset="bases")
        .groupby(["season", "player_id"])[["bases", "pa"]]
        .sum()
    )
    slugging = (totals.bases / totals.pa)[totals.pa >= 50].astype(float)
    players = forecast_df.toPandas().set_index("player_id").sort_index()
    np.testing.assert_allclose(players.slg_2023, slugging[2023])
    np.testing.assert_allclose(players.slg_2024, slugging[2024].reindex(players.index))

    scored = players.dropna()
    league_slg = totals.bases[2023].sum() / totals.pa[2023].sum()
    best_baseline = min(
        rmse(scored.slg_2023, scored.slg_2024), rmse(league_slg, scored.slg_2024)
    )
    assert rmse(scored.projected_slg, scored.slg_2024) <= 0.95 * best_baseline
    batting_df, games_df = read_tables(spark, medium_dir, BATTING_LOG, DIM_GAMES)
    perturbed_df = forecasts.project_slugging(
        perturb_from_date(batting_df, date(2024, 1, 1), "hits", "hr"), games_df
    )
    assert_forecast_unchanged(forecast_df, perturbed_df, "player_id", "projected_slg")


def test_forecasts_stay_in_range_on_extreme_inputs(spark, awkward_dir):
    assert all(
        0 < probability < 1
        for probability in values(
            forecasts.predict_home_win(spark, awkward_dir), "win_probability"
        )
    )
    strikeouts = values(
        forecasts.forecast_pitcher_strikeouts(spark, awkward_dir), "expected_k"
    )
    slugging = values(
        forecasts.project_next_season_slugging(spark, awkward_dir), "projected_slg"
    )
    assert (
        strikeouts
        and slugging
        and all(0 <= value < np.inf for value in strikeouts + slugging)
    )


def test_outlier_lines_and_blowouts_have_a_capped_effect_on_forecasts(spark, small_dir):
    games_df, batting_df, pitching_df = read_tables(
        spark, small_dir, DIM_GAMES, BATTING_LOG, PITCHING_LOG
    )
    previous_day = date(2025, 7, 17)
    teams = {"home_team_id": -1, "away_team_id": -2}

    def predict_probability(
        margin: int = 20, at_bats: int = 0, innings: int = 0
    ) -> float:
        game_rows = [
            make_game(-1, previous_day, home_score=margin, away_score=0, **teams),
            make_game(-2, **teams),
        ]
        batting_row = make_log_line(
            -1,
            -1,
            previous_day,
            team_id=-1,
            ab=at_bats,
            hits=at_bats,
            bb=0,
            doubles=0,
            triples=0,
            hr=0,
        )
        pitching_row = make_log_line(
            -1, -1, previous_day, team_id=-1, ip=float(innings), k=3 * innings, bb=0
        )
        extra_dfs = (
            make_df(DIM_GAMES, game_rows),
            make_df(BATTING_LOG, [batting_row]),
            make_df(PITCHING_LOG, [pitching_row]),
        )
        input_dfs = (
            df.union(extra_df)
            for df, extra_df in zip((games_df, batting_df, pitching_df), extra_dfs)
        )
        return (
            forecasts.predict_home_wins(*input_dfs)
            .where("game_id = -2")
            .first()
            .win_probability
        )

    baseline = predict_probability()
    outlier_probabilities = [
        predict_probability(at_bats=13),
        predict_probability(innings=16),
    ]
    assert all(
        abs(probability - baseline) > 1e-5
        for probability in [predict_probability(margin=30), *outlier_probabilities]
    )
    assert [
        predict_probability(at_bats=900),
        predict_probability(innings=900),
    ] == pytest.approx(outlier_probabilities)


def test_typo_in_any_counting_stat_is_flagged_as_an_anomaly(spark, small_dir):
    batting_df, pitching_df, games_df = read_tables(
        spark, small_dir, BATTING_LOG, PITCHING_LOG, DIM_GAMES
    )
    assert (
        len(anomalies.get_monitored_stats(BATTING)) == 11
        and len(anomalies.get_monitored_stats(PITCHING)) == 9
    )
    ranked_df = anomalies.rank_anomalies(
        batting_df.union(make_df(BATTING_LOG, [make_log_line(-1, -1, ab=4, lob=111)])),
        pitching_df,
        games_df,
    )
    assert values(ranked_df.where("player_id = -1"), "stat", "stat_value") == [
        ("lob", 111)
    ]


def test_injected_anomalies_rank_highest_and_invalid_lines_are_excluded(
    spark, small_dir
):
    batting_df, pitching_df, games_df = read_tables(
        spark, small_dir, BATTING_LOG, PITCHING_LOG, DIM_GAMES
    )
    # The stored log already contains a typo (924 pitches), which must rank above the injected line.
    days = [date(2025, 4, 1) + timedelta(offset) for offset in range(20)]
    reliever_lines = [
        make_log_line(-1, n, day, ip=1.0, pitches=14 + n % 4, k=1)
        for n, day in enumerate(days)
    ]
    starter_line = make_log_line(-1, 99, ip=7.0, pitches=104, k=8)
    typo_line = make_log_line(-2, 99, ab=144, hits=1)
    invalid_line = make_log_line(-3, 99, ab=4, hits=400)
    ranked_df = anomalies.rank_anomalies(
        batting_df.union(make_df(BATTING_LOG, [typo_line, invalid_line])),
        pitching_df.union(make_df(PITCHING_LOG, [*reliever_lines, starter_line])),
        games_df,
    )
    actual = values(
        ranked_df.where("player_id < 0 OR place = 1"),
        "log_name",
        "place",
        "stat",
        "stat_value",
    )
    assert actual == [
        ("batting", 1, "ab", 144),
        ("pitching", 1, "pitches", 924),
        ("pitching", 2, "pitches", 104),
    ]
    assert ranked_df.count() < 0.01 * (batting_df.count() + pitching_df.count())


@pytest.mark.parametrize(
    "job",
    [
        ratings.team_strength_ratings,
        ratings.team_elo_ratings,
        roles.pitcher_role_clusters,
        skill.opponent_adjusted_batting,
        skill.similar_batting_seasons,
        skill.batting_average_intervals,
        forecasts.predict_home_win,
        forecasts.forecast_pitcher_strikeouts,
        forecasts.project_next_season_slugging,
        sketches.approx_distinct_players,
        sketches.approx_era_quantiles,
        anomalies.suspicious_lines,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert values(job(spark, empty_dir)) == []
