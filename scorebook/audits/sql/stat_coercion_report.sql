WITH
-- include: fetched_lines
fields AS (
    SELECT 'batting' AS log_name, unnest(['batting_order', 'ab', 'r', 'h', 'doubles', 'triples', 'hr', 'rbi', 'sb',
                                          'bb', 'k', 'lob', 'bat_avg', 'obp', 'slg', 'ops']) AS field_name
    UNION ALL
    SELECT 'pitching', unnest(['ip', 'h', 'r', 'er', 'bb', 'k', 'hr', 'era', 'p', 's'])
),
texts AS (
    SELECT 'batting' AS log_name, field_name, text FROM raw_batters UNPIVOT INCLUDE NULLS (text FOR field_name IN (
        batting_order, ab, r, h, doubles, triples, hr, rbi, sb, bb, k, lob, bat_avg, obp, slg, ops))
    UNION ALL
    SELECT 'pitching', field_name, text FROM raw_pitchers UNPIVOT INCLUDE NULLS (text FOR field_name IN (
        ip, h, r, er, bb, k, hr, era, p, s))
),
classed AS (
    SELECT *, CASE WHEN text IS NULL THEN 'null' WHEN trim(text, ' ') = '' THEN 'blank'
                   WHEN if(field_name IN ('bat_avg', 'obp', 'slg', 'ops', 'ip', 'era'),
                           regexp_full_match(text, ' *[+-]?[0-9]*\.?[0-9]* *')
                               AND length(regexp_replace(text, '[^0-9]', '', 'g')) BETWEEN 1 AND 18,
                           regexp_full_match(text, ' *[+-]?[0-9]{1,9} *')) THEN 'readable'
                   ELSE 'unreadable' END AS outcome
    FROM texts
),
commonest AS (
    SELECT log_name, field_name, first(text ORDER BY times DESC, text) AS commonest_unreadable
    FROM (SELECT log_name, field_name, text, count(*) AS times FROM classed WHERE outcome = 'unreadable' GROUP BY ALL)
    GROUP BY ALL
)
SELECT log_name, field_name, count(*) FILTER (outcome = 'null') AS null_values,
       count(*) FILTER (outcome = 'blank') AS blank_values, count(*) FILTER (outcome = 'readable') AS readable_values,
       count(*) FILTER (outcome = 'unreadable') AS unreadable_values, commonest_unreadable
FROM fields LEFT JOIN classed USING (log_name, field_name) LEFT JOIN commonest USING (log_name, field_name)
GROUP BY ALL
