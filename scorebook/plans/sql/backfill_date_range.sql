WITH
-- include: latest_games
-- include: fetched_lines
-- include: incoming_lines
-- include: stored_lines
-- include: screened_lines
calendar AS (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS game_date),
games AS (SELECT *, game_id IN (SELECT game_id FROM dim_games) AS known FROM latest_games),
added AS (
    SELECT game_date, count(*) FILTER (log_name = 'batting') AS batting,
           count(*) FILTER (log_name = 'pitching') AS pitching
    FROM screened_lines WHERE reason IS NULL GROUP BY game_date
)
SELECT game_date, count(game_id) AS games_scheduled,
       count(*) FILTER (NOT has_boxscore) AS games_without_box,
       count(*) FILTER (has_boxscore AND fault IS NOT NULL) AS games_rejected,
       count(*) FILTER (has_boxscore AND fault IS NULL AND known) AS games_updated,
       count(*) FILTER (has_boxscore AND fault IS NULL AND NOT known) AS games_inserted,
       coalesce(max(batting), 0) AS batting_added, coalesce(max(pitching), 0) AS pitching_added
FROM calendar LEFT JOIN games USING (game_date) LEFT JOIN added USING (game_date)
GROUP BY game_date
