WITH
-- include: team_results
marked AS (
    SELECT *, row_number() OVER (PARTITION BY season, team_id ORDER BY game_date DESC, game_id DESC) AS recency,
           count(*) FILTER (scored <= allowed) OVER (PARTITION BY season, team_id ORDER BY game_date,
               game_id) AS setbacks
    FROM team_results WHERE game_type_id = 1
),
records AS (
    SELECT season, team_id, team_name, count(*) FILTER (scored > allowed) AS wins,
           count(*) FILTER (scored < allowed) AS losses, count(*) FILTER (scored = allowed) AS tied_games,
           sum(scored)::BIGINT AS runs_scored, sum(allowed)::BIGINT AS runs_allowed,
           wins / nullif(wins + losses, 0) AS win_pct,
           count(*) FILTER (scored > allowed AND recency <= 10) AS wins_last_10, max(streak) AS longest_win_streak
    FROM (SELECT *, count(*) FILTER (scored > allowed) OVER (PARTITION BY season, team_id, setbacks) AS streak
        FROM marked)
    LEFT JOIN dim_teams USING (team_id)
    GROUP BY season, team_id, team_name
)
SELECT *, rank() OVER (PARTITION BY season ORDER BY win_pct DESC NULLS LAST) AS place FROM records
