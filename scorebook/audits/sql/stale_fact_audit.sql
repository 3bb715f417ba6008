WITH
-- include: stored_lines
fact_lines AS (FROM stored_lines SEMI JOIN dim_games USING (game_id)),
-- include: fresh_facts
figures AS (
    SELECT is_stored, fact, player_id, season, game_date,
           [games_played, ab, runs, hits, doubles, triples, hr, rbi, sb, bb, k, earned_runs, pitches, strikes]
               AS totals,
           [ip, bat_avg, obp, slg, ops, era, whip, bb_percent, k_percent] AS rates
    FROM (SELECT *, false AS is_stored FROM fresh_facts
          UNION ALL BY NAME SELECT *, 'batting' AS fact, true AS is_stored FROM stored_batting_fact
          UNION ALL BY NAME SELECT *, 'pitching' AS fact, true AS is_stored FROM stored_pitching_fact)
),
days AS (
    SELECT fact, player_id, season, game_date, count(s.totals) AS held, least(count(d.totals), 1) AS owed,
           count(*) FILTER (s.totals IS NOT DISTINCT FROM d.totals AND list_bool_and([
               coalesce(abs(pair[1] - pair[2]) <= 1e-9 * (1 + abs(pair[2])), pair[1] IS NULL AND pair[2] IS NULL)
               FOR pair IN list_zip(s.rates, d.rates)])) AS correct
    FROM (FROM figures WHERE is_stored) s
    FULL JOIN (FROM figures WHERE NOT is_stored) d USING (fact, player_id, season, game_date)
    GROUP BY ALL
)
SELECT fact, player_id, season, min(game_date) AS stale_from, count(*) FILTER (held = 0) AS rows_missing,
       sum(greatest(held - owed, 0))::BIGINT AS rows_surplus,
       count(*) FILTER (held > 0 AND owed = 1 AND correct = 0) AS rows_wrong
FROM days
WHERE held <> owed OR correct = 0
GROUP BY ALL
