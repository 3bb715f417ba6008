WITH
-- include: counted_lines
lines AS (SELECT *, if(batting_order BETWEEN 100 AND 999, batting_order // 100, NULL) AS lineup_slot FROM batting)
SELECT grouping(season, team_id, field_position, lineup_slot)::INT AS rollup_level,
       season, team_id, field_position, lineup_slot, count(*) AS line_count,
       sum(COLUMNS('^(ab|hits|hr|bb)$'))::BIGINT, sum(hits) / nullif(sum(ab) + sum(bb), 0) AS bat_avg
FROM lines
GROUP BY CUBE (season, team_id, field_position, lineup_slot)
HAVING line_count > 0
