WITH
-- include: counted_lines
lines AS (SELECT * FROM batting WHERE game_type_id = 1),
totals AS (
    SELECT d.season, d.game_date, player_id, sum(hr)::BIGINT AS hr, max(l.game_date) AS reached_on
    FROM (SELECT DISTINCT season, game_date FROM lines) d
    JOIN lines l ON l.season = d.season AND l.game_date <= d.game_date
    WHERE hr > 0 GROUP BY ALL
)
SELECT season, game_date, (row_number() OVER (PARTITION BY game_date ORDER BY hr DESC, player_id))::INT AS place,
       player_id, hr, reached_on
FROM totals
QUALIFY place <= 5
