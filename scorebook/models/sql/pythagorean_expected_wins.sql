WITH
-- include: team_results
records AS (
    SELECT season, team_id, count(*) FILTER (scored > allowed) AS wins, count(*) FILTER (scored < allowed) AS losses,
           sum(scored)::BIGINT AS runs_scored, sum(allowed)::BIGINT AS runs_allowed
    FROM team_results WHERE game_type_id = 1 AND scored <> allowed GROUP BY ALL
),
points AS (
    SELECT ln(runs_scored / runs_allowed) AS x, ln(wins / losses) AS y
    FROM records WHERE least(wins, losses, runs_scored, runs_allowed) > 0
)
SELECT *, CASE WHEN least(runs_scored, runs_allowed) > 0
               THEN (wins + losses) / (1 + pow(runs_allowed / runs_scored, exponent)) END AS expected_wins
FROM (SELECT *, (SELECT sum(x * y) / nullif(sum(x * x), 0) FROM points) AS exponent FROM records)
