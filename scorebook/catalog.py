"""Registry of all jobs that can be run on a data directory as ``job(spark, data_dir)``."""

from __future__ import annotations

from scorebook.audits import consistency, constraints, feeds, freshness
from scorebook.models import (
    anomalies,
    forecasts,
    networks,
    ratings,
    roles,
    run_values,
    sketches,
    skill,
)
from scorebook.plans import (
    calendar,
    dimensions,
    facts,
    ingest,
    landed,
    loads,
    logs,
    maintenance,
    publish,
    quarantine,
    repairs,
    restatements,
    setup,
)
from scorebook.reports import (
    batting,
    careers,
    exports,
    leaders,
    pitching,
    splits,
    teams,
)
from scorebook.streaming import (
    alerts,
    bursts,
    incremental,
    landing,
    live_dimensions,
    live_totals,
    monitoring,
)

# Audits, reports and models.
QUERIES = (
    consistency.double_booked_players,
    consistency.impossible_lines_audit,
    consistency.lineup_audit,
    consistency.referential_integrity_audit,
    consistency.score_reconciliation,
    constraints.stored_constraint_audit,
    feeds.profile_fetch_worklist,
    feeds.resolve_team_names,
    feeds.schedule_change_history,
    feeds.stat_coercion_report,
    freshness.frozen_batting_audit,
    freshness.late_game_impact,
    freshness.load_calendar_gaps,
    freshness.stale_fact_audit,
    logs.flatten_batting_lines,
    logs.flatten_pitching_lines,
    batting.batting_as_of_requests,
    batting.batting_standard_rates,
    batting.career_batting_totals,
    batting.hitting_streaks,
    batting.requested_game_logs,
    batting.rolling_batting_form,
    careers.player_profile_history,
    careers.player_team_stints,
    exports.game_summary_export,
    leaders.batting_leaders,
    leaders.batting_percentile_ranks,
    leaders.home_run_race,
    leaders.pitching_leaders_by_team,
    pitching.fielding_independent_pitching,
    pitching.pitcher_rest_and_workload,
    pitching.pitching_standard_rates,
    pitching.weekly_pitching_snapshots,
    splits.batter_pitcher_history,
    splits.batting_splits_cube,
    splits.platoon_splits,
    teams.park_factors,
    teams.pregame_matchup_sheet,
    teams.team_season_to_date,
    teams.team_standings,
    anomalies.suspicious_lines,
    forecasts.forecast_pitcher_strikeouts,
    forecasts.predict_home_win,
    forecasts.project_next_season_slugging,
    networks.teammate_separation,
    networks.transfer_networks,
    ratings.pythagorean_expected_wins,
    ratings.team_elo_ratings,
    ratings.team_strength_ratings,
    roles.pitcher_role_clusters,
    run_values.run_value_weights,
    sketches.approx_distinct_players,
    sketches.approx_era_quantiles,
    skill.batting_average_intervals,
    skill.opponent_adjusted_batting,
    skill.shrunk_batting_averages,
    skill.similar_batting_seasons,
)

# These jobs write to a scratch warehouse and return the result; the data directory is not modified.
TRIAL_LOADS = (
    setup.create_warehouse,
    ingest.ingest_boxscore_files,
    ingest.ingest_profile_files,
    ingest.ingest_schedule_files,
    calendar.scheduled_games,
    dimensions.load_players,
    dimensions.upsert_games,
    dimensions.upsert_teams,
    dimensions.upsert_venues,
    logs.append_batting_log,
    logs.append_missing_batters,
    logs.append_missing_pitchers,
    logs.append_pitching_log,
    logs.correct_batting_lines,
    logs.correct_pitching_lines,
    quarantine.quarantine_line_rejects,
    quarantine.quarantine_schedule_rejects,
    landed.load_landed_files,
    loads.backfill_date_range,
    loads.daily_load,
    loads.extend_batting_fact,
    loads.extend_pitching_fact,
    loads.rebuild_from_feeds,
    repairs.repair_missing_dimensions,
    restatements.restate_stored_games,
    facts.batting_season_to_date,
    facts.pitching_season_to_date,
    maintenance.compact_game_logs,
    maintenance.replace_table_in_place,
    publish.publish_to_database,
    alerts.stream_stalled_games,
    bursts.stream_refresh_bursts,
    incremental.stream_incremental_load,
    incremental.stream_latest_totals,
    landing.stream_landed_files,
    live_dimensions.stream_live_scores,
    live_dimensions.stream_player_upserts,
    live_totals.stream_live_batting_totals,
    monitoring.stream_feed_health,
    monitoring.stream_match_boxscores,
)

JOBS = {job.__name__: job for job in (*QUERIES, *TRIAL_LOADS)}
