WITH checks AS (
    SELECT 'batting' AS log_name, player_id, game_id, game_date,
           least(ab, runs, hits, doubles, triples, hr, rbi, sb, bb, k, lob) < 0 AS negative,
           hits > ab AS hits_over_ab, doubles::BIGINT + triples + hr > hits AS extra_bases_over_hits,
           k > ab AS k_over_ab
    FROM batting_log
    UNION ALL BY NAME
    SELECT 'pitching' AS log_name, player_id, game_id, game_date,
           least(ip, hits, runs, earned_runs, bb, k, hr, pitches, strikes) < 0 AS negative,
           earned_runs > runs AS earned_over_runs, hr > hits AS hr_over_hits, strikes > pitches AS strikes_over_pitches,
           ip - floor(ip) > 0.001 AND abs(ip - floor(ip) - 0.1) > 0.001 AND abs(ip - floor(ip) - 0.2) > 0.001 AS bad_ip
    FROM pitching_log
)
SELECT log_name, player_id, game_id, rule_name, game_date
FROM checks UNPIVOT (broken FOR rule_name IN (negative, hits_over_ab, extra_bases_over_hits, k_over_ab,
                                              earned_over_runs, hr_over_hits, strikes_over_pitches, bad_ip))
WHERE broken
