WITH
-- include: counted_lines
requested AS (SELECT * FROM batting SEMI JOIN refresh_requests USING (player_id, season))
SELECT player_id, season, row_number() OVER (PARTITION BY player_id, season ORDER BY game_date, game_id) AS game_no,
       game_id, game_date, game_type_id, opposing_team_id, is_home, ab, hits, hr, bb
FROM requested
