stored_lines AS (
    SELECT 'batting' AS log_name, * FROM batting_log
    UNION ALL BY NAME
    SELECT 'pitching' AS log_name, * FROM pitching_log
)
