WITH
-- include: latest_games
-- include: fetched_lines
-- include: incoming_lines
-- include: stored_lines
restated AS (
    SELECT DISTINCT game_id, g.fault IS NULL AS is_storable
    FROM latest_games g JOIN boxscore_fetches b USING (game_id) JOIN schedule_status s USING (game_id)
    WHERE b.is_latest AND s.status = 'final' AND s.fetched_at <= g.fetched_at AND s.fetched_at <= b.fetched_at
      AND game_id IN (SELECT game_id FROM dim_games UNION SELECT game_id FROM stored_lines)
),
firsts AS (
    SELECT * EXCLUDE (fetched_at, line_no, is_latest, fault)
    FROM incoming SEMI JOIN restated USING (game_id) WHERE is_latest AND fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY log_name, game_id, player_id ORDER BY is_home DESC, line_no) = 1
),
fact_lines AS (
    FROM (FROM firsts
          UNION ALL BY NAME
          FROM stored_lines ANTI JOIN firsts USING (log_name, game_id, player_id)
                            ANTI JOIN firsts AS side USING (log_name, game_id, is_home))
    WHERE game_id IN (SELECT game_id FROM dim_games UNION SELECT game_id FROM restated WHERE is_storable)
),
-- include: fresh_facts
one_sided_lines AS (
    SELECT * EXCLUDE (sign), sum(sign) AS balance
    FROM (SELECT *, -1 AS sign FROM stored_lines SEMI JOIN dim_games USING (game_id)
          UNION ALL BY NAME
          SELECT *, 1 AS sign FROM fact_lines)
    GROUP BY ALL HAVING balance <> 0
),
seasons AS (
    SELECT fact, player_id, season, count(*) FILTER (net > 0) AS lines_added,
           count(*) FILTER (net < 0) AS lines_removed, count(*) FILTER (net = 0) AS lines_changed
    FROM (SELECT log_name AS fact, player_id, year(game_date)::INT AS season, game_id, sum(balance) AS net
          FROM one_sided_lines GROUP BY ALL)
    GROUP BY ALL
),
former_rows AS (
    SELECT 'batting' AS fact, player_id, season, count(*) AS former FROM stored_batting_fact GROUP BY ALL
    UNION ALL
    SELECT 'pitching', player_id, season, count(*) FROM stored_pitching_fact GROUP BY ALL
),
last_rows AS (
    SELECT *, count(*) OVER own AS fresh FROM fresh_facts
    WINDOW own AS (PARTITION BY fact, player_id, season)
    QUALIFY game_date = max(game_date) OVER own
)
SELECT seasons.*, coalesce(former, 0) AS rows_before, coalesce(fresh, 0) AS rows_after,
       game_date, games_played, hits, ops, era
FROM seasons LEFT JOIN former_rows USING (fact, player_id, season) LEFT JOIN last_rows USING (fact, player_id, season)
