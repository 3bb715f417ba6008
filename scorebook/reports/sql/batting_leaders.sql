WITH
-- include: counted_lines
totals AS (
    SELECT player_id, season, sum(COLUMNS('^(hits|hr|rbi|sb)$'))::DOUBLE,
           if(sum(ab) + sum(bb) >= 50, sum(hits) / (sum(ab) + sum(bb)), NULL) AS bat_avg
    FROM batting WHERE game_type_id = 1 GROUP BY ALL
)
SELECT season, category, player_id, player_name, stat_value,
       (rank() OVER (PARTITION BY season, category ORDER BY stat_value DESC))::INT AS place
FROM (FROM totals UNPIVOT (stat_value FOR category IN (hits, hr, rbi, sb, bat_avg)))
LEFT JOIN dim_players USING (player_id)
QUALIFY place <= 10
