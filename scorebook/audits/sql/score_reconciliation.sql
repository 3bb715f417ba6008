WITH sides AS (SELECT game_id, unnest([1, 0]) AS is_home, unnest([home_score, away_score]) AS score FROM dim_games),
totals AS (
    SELECT *,
           (SELECT sum(runs) FROM batting_log l
               WHERE l.game_id = s.game_id AND l.is_home = s.is_home)::BIGINT AS batting_runs,
           (SELECT sum(runs) FROM pitching_log l
               WHERE l.game_id = s.game_id AND l.is_home <> s.is_home)::BIGINT AS allowed_runs
    FROM sides s
)
SELECT *, CASE WHEN batting_runs IS NULL OR allowed_runs IS NULL THEN 'missing'
               WHEN batting_runs = score AND allowed_runs = score THEN 'ok'
               WHEN batting_runs = allowed_runs AND batting_runs < score THEN 'behind' ELSE 'mismatch' END AS status
FROM totals
