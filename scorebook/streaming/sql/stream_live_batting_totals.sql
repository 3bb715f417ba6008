WITH
-- include: latest_games
-- include: fetched_lines
firsts AS (
    SELECT * FROM batter_lines WHERE is_latest AND player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY is_home DESC, line_no) = 1
)
SELECT player_id, year(game_date)::INT AS season, count(*) AS games_played,
       coalesce(sum(COLUMNS('^(ab|hits|hr|bb|k)$')), 0)::BIGINT
FROM firsts JOIN latest_games USING (game_id)
WHERE fault IS NULL
GROUP BY ALL
