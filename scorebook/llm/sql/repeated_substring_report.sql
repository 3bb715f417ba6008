WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
places AS (SELECT doc_id, unnest(range(octet_length(data))) AS place FROM texts),
bytes AS (
    SELECT doc_id, place, hex(data[place + 1:place + 1]) AS byte, data[place + 1:place + 50] AS string
    FROM places JOIN texts USING (doc_id)
),
starts AS (
    SELECT *, octet_length(string) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeats FROM bytes
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM starts
),
edged AS (SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS after_removed FROM marked)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND NOT after_removed) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN edged USING (doc_id)
GROUP BY doc_id
