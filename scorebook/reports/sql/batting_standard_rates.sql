WITH
-- include: counted_lines
totals AS (
    SELECT DISTINCT player_id, season, game_type_id, game_date, count(*) OVER so_far AS games_played,
           (sum(COLUMNS('^(ab|hits|doubles|triples|hr|bb)$')) OVER so_far)::BIGINT
    FROM batting
    WINDOW so_far AS (PARTITION BY player_id, season, game_type_id ORDER BY game_date)
)
SELECT * EXCLUDE (doubles, triples, hr), hits + doubles + 2 * triples + 3 * hr AS total_bases,
       hits / nullif(ab, 0) AS bat_avg, (hits + bb) / nullif(ab + bb, 0) AS obp,
       total_bases / nullif(ab, 0) AS slg, obp + slg AS ops
FROM totals
