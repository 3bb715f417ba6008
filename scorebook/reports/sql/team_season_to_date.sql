WITH
-- include: counted_lines
lines AS (
    SELECT team_id, season, game_date, game_id, ab, hits, bb, runs FROM batting
    UNION ALL BY NAME
    SELECT team_id, season, game_date, game_id, ip, runs AS runs_allowed, earned_runs FROM pitching
),
totals AS (
    SELECT DISTINCT team_id, season, game_date, count(DISTINCT game_id) OVER so_far AS games_played,
           (sum(COLUMNS('^(ab|hits|bb|runs)$')) OVER so_far)::BIGINT, (sum(ip) OVER so_far)::DOUBLE AS ip,
           (sum(COLUMNS('^(runs_allowed|earned_runs)$')) OVER so_far)::BIGINT
    FROM lines
    WINDOW so_far AS (PARTITION BY team_id, season ORDER BY game_date)
)
SELECT *, hits / nullif(ab + bb, 0) AS bat_avg, 9 * earned_runs / nullif(ip, 0) AS era FROM totals
