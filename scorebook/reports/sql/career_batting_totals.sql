WITH
-- include: counted_lines
seasons AS (
    SELECT player_id, season, count(*) AS games_played, count(DISTINCT team_id) AS teams, sum(ab)::BIGINT AS ab,
           sum(bb)::BIGINT AS bb, sum(hits)::BIGINT AS hits, sum(hr)::BIGINT AS hr
    FROM batting GROUP BY ALL
)
SELECT *, (sum(games_played) OVER career)::BIGINT AS career_games, (sum(ab) OVER career)::BIGINT AS career_ab,
       (sum(bb) OVER career)::BIGINT AS career_bb, (sum(hits) OVER career)::BIGINT AS career_hits,
       (sum(hr) OVER career)::BIGINT AS career_hr,
       hits / nullif(ab + bb, 0) AS bat_avg, career_hits / nullif(career_ab + career_bb, 0) AS career_avg,
       hr - (SELECT p.hr FROM seasons p WHERE p.player_id = s.player_id AND p.season = s.season - 1) AS hr_change
FROM seasons s
WINDOW career AS (PARTITION BY player_id ORDER BY season)
