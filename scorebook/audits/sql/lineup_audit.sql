WITH orders AS (
    SELECT game_id, is_home, count(*) AS batters,
           batting_order IN (100, 200, 300, 400, 500, 600, 700, 800, 900) AS is_starter
    FROM batting_log GROUP BY game_id, is_home, batting_order
)
SELECT game_id, is_home, sum(batters)::BIGINT AS line_count, (9 - count(*) FILTER (is_starter))::INT AS empty_slots,
       (count(*) FILTER (is_starter AND batters > 1))::INT AS crowded_slots
FROM orders
GROUP BY game_id, is_home
HAVING empty_slots > 0 OR crowded_slots > 0
