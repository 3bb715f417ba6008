WITH
-- include: counted_lines
main_pitchers AS (
    SELECT game_id, 1 - is_home AS is_home, first(throw_hand ORDER BY ip DESC NULLS LAST, player_id) AS hand
    FROM pitching_log LEFT JOIN dim_players USING (player_id) GROUP BY ALL
)
SELECT player_id, season, is_home, coalesce(hand, 'unknown') AS pitcher_hand, count(*) AS games,
       sum(COLUMNS('^(ab|hits|hr|bb|k)$'))::BIGINT, sum(hits) / nullif(sum(ab) + sum(bb), 0) AS bat_avg
FROM batting LEFT JOIN main_pitchers USING (game_id, is_home)
GROUP BY ALL
