WITH
-- include: latest_games
-- include: fetched_lines
-- include: incoming_lines
flattened AS (SELECT * EXCLUDE (is_latest, fault) FROM incoming_batting)
SELECT * FROM flattened
