WITH
-- include: counted_lines
totals AS (
    SELECT DISTINCT player_id, season, game_date, count(*) OVER so_far AS games_played,
           (sum(ip) OVER so_far)::DOUBLE AS ip,
           (sum(COLUMNS('^(hits|runs|earned_runs|bb|k|hr|pitches|strikes)$')) OVER so_far)::BIGINT
    FROM pitching
    WINDOW so_far AS (PARTITION BY player_id, season ORDER BY game_date)
)
SELECT *, 9 * earned_runs / nullif(ip, 0) AS era, (bb + hits) / nullif(ip, 0) AS whip,
       bb / nullif(ip, 0) AS bb_percent, k / nullif(ip, 0) AS k_percent
FROM totals
