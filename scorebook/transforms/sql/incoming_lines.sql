side_context AS (
    SELECT game_id, is_home, game_date,
           if(is_home = 1, home_team_id, away_team_id) AS team_id,
           if(is_home = 1, away_team_id, home_team_id) AS opposing_team_id,
           game_date IS NULL OR home_team_id IS NULL OR away_team_id IS NULL AS no_context
    FROM (SELECT *, unnest([1, 0]) AS is_home FROM latest_games)
),
incoming_batting AS (
    SELECT player_id, game_date, game_id, team_id, opposing_team_id, is_home, field_position, batting_order,
           ab, runs, hits, doubles, triples, hr, rbi, sb, bb, k, lob, bat_avg, obp, slg, ops,
           fetched_at, line_no, is_latest,
           CASE WHEN player_id IS NULL THEN 'null_player' WHEN no_context THEN 'no_context'
                WHEN length(field_position) > 5 THEN 'long_position' END AS fault
    FROM batter_lines JOIN side_context USING (game_id, is_home)
),
incoming_pitching AS (
    SELECT player_id, game_date, game_id, team_id, opposing_team_id, is_home,
           ip, hits, runs, earned_runs, bb, k, hr, era, pitches, strikes, fetched_at, line_no, is_latest,
           CASE WHEN player_id IS NULL THEN 'null_player' WHEN no_context THEN 'no_context' END AS fault
    FROM pitcher_lines JOIN side_context USING (game_id, is_home)
),
incoming AS (
    SELECT 'batting' AS log_name, * FROM incoming_batting
    UNION ALL BY NAME
    SELECT 'pitching' AS log_name, * FROM incoming_pitching
)
