WITH
-- include: counted_lines
totals AS (
    SELECT player_id, season, sum(pa)::BIGINT AS pa, sum(hits) + sum(doubles) + 2 * sum(triples) + 3 * sum(hr) AS bases
    FROM batting WHERE pa + hits + doubles + triples + hr IS NOT NULL GROUP BY ALL
),
league AS (SELECT season, sum(bases) / nullif(sum(pa), 0) AS league_slg FROM totals GROUP BY season)
SELECT player_id, season, pa, bases / pa AS slg, rank() OVER (PARTITION BY season ORDER BY slg DESC) AS place,
       cume_dist() OVER (PARTITION BY season ORDER BY slg) AS percentile, 100 * slg / nullif(league_slg, 0) AS slg_index
FROM totals JOIN league USING (season)
WHERE pa >= 50
