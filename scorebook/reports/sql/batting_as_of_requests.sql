WITH
-- include: counted_lines
requests AS (SELECT *, make_timestamp(epoch_us(requested_at))::DATE AS asked_on FROM refresh_requests)
SELECT request_id, r.player_id, r.season, max(game_date) AS as_of_date, count(game_id) AS games_played,
       sum(ab)::BIGINT AS ab, sum(hits)::BIGINT AS hits, sum(hr)::BIGINT AS hr, sum(bb)::BIGINT AS bb,
       sum(hits) / nullif(sum(ab) + sum(bb), 0) AS bat_avg
FROM requests r LEFT JOIN batting b ON b.player_id = r.player_id AND b.season = r.season AND b.game_date < r.asked_on
GROUP BY ALL
