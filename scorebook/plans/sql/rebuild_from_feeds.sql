WITH
-- include: latest_games
-- include: fetched_lines
-- include: incoming_lines
stored_lines AS (SELECT log_name, game_id, player_id, is_home FROM incoming WHERE false),
-- include: screened_lines
counted AS (
    SELECT *, log_name = 'batting' AS batted
    FROM screened_lines SEMI JOIN (FROM latest_games WHERE fault IS NULL) USING (game_id)
    WHERE reason IS NULL
)
SELECT player_id, year(game_date)::INT AS season,
       count(*) FILTER (batted) AS games_batted, count(*) FILTER (NOT batted) AS games_pitched,
       (2 * sum(hits) FILTER (batted) + sum(doubles) + 2 * sum(triples) + 3 * sum(hr) FILTER (batted))
           / nullif(sum(ab) + sum(bb) FILTER (batted), 0) AS ops,
       9 * sum(earned_runs) / nullif(sum(ip::DECIMAL(38, 12)), 0)::DOUBLE AS era, max(game_date) AS last_date
FROM counted
GROUP BY ALL
