SELECT b.player_id AS batter_id, p.player_id AS pitcher_id, count(*) AS games,
       min(b.game_date) AS first_date, max(b.game_date) AS last_date,
       sum(b.ab)::BIGINT AS ab, sum(b.bb)::BIGINT AS bb, sum(b.hits)::BIGINT AS hits, sum(b.hr)::BIGINT AS hr,
       sum(b.k)::BIGINT AS k, sum(b.hits) / nullif(sum(b.ab) + sum(b.bb), 0) AS bat_avg
FROM batting_log b JOIN pitching_log p USING (game_id) SEMI JOIN dim_games USING (game_id)
WHERE b.is_home <> p.is_home AND b.player_id <> p.player_id
GROUP BY ALL
HAVING games >= 3
