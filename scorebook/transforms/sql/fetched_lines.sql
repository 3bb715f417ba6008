boxscore_fetches AS (
    SELECT *, fetched_at = max(fetched_at) OVER (PARTITION BY game_id) AS is_latest
    FROM boxscore_feed
    QUALIFY row_number() OVER (PARTITION BY game_id, fetched_at) = 1
),
boxscore_sides AS (
    SELECT game_id, fetched_at, is_latest, 1 AS is_home, home_batters AS batters, home_pitchers AS pitchers
    FROM boxscore_fetches
    UNION ALL
    SELECT game_id, fetched_at, is_latest, 0, away_batters, away_pitchers FROM boxscore_fetches
),
raw_batters AS (
    SELECT * EXCLUDE (line), line.*
    FROM (SELECT * EXCLUDE (batters, pitchers), (generate_subscripts(batters, 1) - 1)::INT AS line_no,
                 unnest(batters) AS line FROM boxscore_sides)
    WHERE line_no > 0
),
raw_pitchers AS (
    SELECT * EXCLUDE (line), line.*
    FROM (SELECT * EXCLUDE (batters, pitchers), (generate_subscripts(pitchers, 1) - 1)::INT AS line_no,
                 unnest(pitchers) AS line FROM boxscore_sides)
    WHERE line_no > 0
),
batter_lines AS (
    SELECT * RENAME (person_id AS player_id, r AS runs, h AS hits)
    FROM (
        SELECT game_id, fetched_at, is_latest, is_home, line_no, person_id, field_position,
               try_cast(regexp_extract(COLUMNS('^(batting_order|ab|r|h|doubles|triples|hr|rbi|sb|bb|k|lob)$'),
                                       '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT),
               CASE WHEN length(regexp_replace(COLUMNS('^(bat_avg|obp|slg|ops)$'), '[^0-9]', '', 'g')) BETWEEN 1 AND 18
                    THEN try_cast(regexp_extract(COLUMNS('^(bat_avg|obp|slg|ops)$'),
                                                 '^ *([+-]?[0-9]*\.?[0-9]*) *$', 1) AS DOUBLE) END
        FROM raw_batters
    )
),
pitcher_lines AS (
    SELECT * RENAME (person_id AS player_id, r AS runs, h AS hits, er AS earned_runs, p AS pitches, s AS strikes)
    FROM (
        SELECT game_id, fetched_at, is_latest, is_home, line_no, person_id,
               try_cast(regexp_extract(COLUMNS('^(h|r|er|bb|k|hr|p|s)$'), '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT),
               CASE WHEN length(regexp_replace(COLUMNS('^(ip|era)$'), '[^0-9]', '', 'g')) BETWEEN 1 AND 18
                    THEN try_cast(regexp_extract(COLUMNS('^(ip|era)$'), '^ *([+-]?[0-9]*\.?[0-9]*) *$', 1) AS DOUBLE)
                        END
        FROM raw_pitchers
    )
)
