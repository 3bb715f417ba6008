WITH RECURSIVE
-- include: stored_lines
members AS (SELECT player_id, team_id FROM stored_lines GROUP BY ALL HAVING count(DISTINCT game_id) >= 10),
links AS (SELECT DISTINCT a.team_id, b.team_id AS linked_id FROM members a JOIN members b USING (player_id)),
reach (team_id, reached_id) AS (
    SELECT DISTINCT team_id, team_id FROM stored_lines
    UNION
    SELECT reach.team_id, linked_id FROM reach JOIN links ON links.team_id = reached_id
)
SELECT reach.team_id, min(reached_id) AS network_id, count(DISTINCT reached_id) AS network_teams,
       count(DISTINCT player_id) AS network_players
FROM reach LEFT JOIN members ON members.team_id = reached_id
GROUP BY ALL
