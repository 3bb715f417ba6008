fact_totals AS (
    SELECT DISTINCT log_name AS fact, player_id, year(game_date)::INT AS season, game_date,
           count(*) OVER so_far AS games_played, (sum(ip::DECIMAL(38, 12)) OVER so_far)::DOUBLE AS ip,
           (sum(COLUMNS('^(ab|runs|hits|doubles|triples|hr|rbi|sb|bb|k|earned_runs|pitches|strikes)$'))
               OVER so_far)::BIGINT
    FROM fact_lines
    WINDOW so_far AS (PARTITION BY log_name, player_id, year(game_date) ORDER BY game_date)
),
fresh_facts AS (
    SELECT *, hits / nullif(ab + bb, 0) AS bat_avg, bat_avg AS obp,
           (hits + doubles + 2 * triples + 3 * hr) / nullif(ab + bb, 0) AS slg, obp + slg AS ops,
           9 * earned_runs / nullif(ip, 0) AS era, (bb + hits) / nullif(ip, 0) AS whip,
           bb / nullif(ip, 0) AS bb_percent, k / nullif(ip, 0) AS k_percent
    FROM fact_totals
)
