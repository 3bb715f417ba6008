team_results AS (
    SELECT game_id, game_date, year(game_date)::INT AS season, game_type_id,
           unnest([home_team_id, away_team_id]) AS team_id, unnest([away_team_id, home_team_id]) AS opponent_id,
           unnest([home_score, away_score])::BIGINT AS scored, unnest([away_score, home_score])::BIGINT AS allowed
    FROM dim_games
    WHERE home_team_id <> away_team_id
)
