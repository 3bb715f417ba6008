WITH
-- include: fetched_lines
firsts AS (
    SELECT * FROM batter_lines WHERE is_latest
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY is_home DESC, line_no) = 1
)
SELECT player_id, game_id, stat, stored_value, feed_value
FROM (FROM batting_log UNPIVOT INCLUDE NULLS (
         stored_value FOR stat IN (ab, runs, hits, doubles, triples, hr, rbi, sb, bb, k, lob)))
JOIN (FROM firsts UNPIVOT INCLUDE NULLS (
         feed_value FOR stat IN (ab, runs, hits, doubles, triples, hr, rbi, sb, bb, k, lob)))
    USING (player_id, game_id, stat)
WHERE stored_value IS DISTINCT FROM feed_value
