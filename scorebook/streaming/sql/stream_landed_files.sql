WITH
-- include: landed_records
routed AS (SELECT *, trim(payload, ' ') = '' AS blank, id IS NOT NULL AND fetched_at IS NOT NULL AS good
    FROM landed_records)
SELECT feed, file_name, count(*) AS line_count, count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (NOT blank AND NOT good) AS corrupt_lines, count(*) FILTER (good) AS accepted_lines,
       min(fetched_at) FILTER (good) AS first_fetch, max(fetched_at) FILTER (good) AS last_fetch
FROM routed
GROUP BY ALL
