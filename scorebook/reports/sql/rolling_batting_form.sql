WITH
-- include: counted_lines
lines AS (SELECT player_id, game_date, ab, bb, hits, hr FROM batting)
SELECT DISTINCT player_id, game_date,
       count(*) OVER short AS games_7, (sum(COLUMNS('^(ab|bb|hits|hr)$')) OVER short)::BIGINT AS "\1_7",
       sum(hits) OVER short / nullif(sum(ab) OVER short + sum(bb) OVER short, 0) AS bat_avg_7,
       count(*) OVER long AS games_30, (sum(COLUMNS('^(ab|bb|hits|hr)$')) OVER long)::BIGINT AS "\1_30",
       sum(hits) OVER long / nullif(sum(ab) OVER long + sum(bb) OVER long, 0) AS bat_avg_30
FROM lines
WINDOW short AS (PARTITION BY player_id ORDER BY game_date RANGE INTERVAL 6 DAYS PRECEDING),
       long AS (PARTITION BY player_id ORDER BY game_date RANGE INTERVAL 29 DAYS PRECEDING)
