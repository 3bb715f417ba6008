WITH
-- include: latest_games
-- include: fetched_lines
-- include: incoming_lines
firsts AS (
    SELECT * EXCLUDE (fetched_at, line_no, is_latest, fault)
    FROM incoming_batting WHERE is_latest AND fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY is_home DESC, line_no) = 1
)
SELECT * FROM firsts ANTI JOIN batting_log USING (player_id, game_id)
