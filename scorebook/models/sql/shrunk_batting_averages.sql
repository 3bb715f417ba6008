WITH
-- include: counted_lines
totals AS (
    SELECT player_id, season, sum(pa)::BIGINT AS pa, sum(hits)::BIGINT AS hits
    FROM batting WHERE pa > 0 AND hits BETWEEN 0 AND pa GROUP BY ALL
),
priors AS (
    SELECT season, avg(hits / pa) AS m, greatest(var_pop(hits / pa) - m * (1 - m) * avg(1 / pa), 0.0001) AS t,
           greatest(m * (1 - m) / t - 1, 0) AS prior_pa
    FROM totals WHERE pa >= 20 GROUP BY season
)
SELECT player_id, season, pa, hits, m AS prior_avg, prior_pa, (hits + prior_pa * m) / (pa + prior_pa) AS shrunk_avg
FROM totals LEFT JOIN priors USING (season)
