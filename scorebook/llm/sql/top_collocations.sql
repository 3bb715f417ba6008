WITH
pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(
                   translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([words[first:first + size - 1] FOR first IN range(1, len(words) - size + 2)]) AS words
          FROM pieces, range(1, 5) AS sizes (size))
    GROUP BY ALL HAVING f >= 30
),
scored AS (
    SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, rest.f AS r,
           (2000000 * whole.f::HUGEINT // (head.f + rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) AS whole
    JOIN frequent AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN frequent AS rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
),
enclosed AS (
    SELECT lang, words[first:last] AS part, max(f) AS around
    FROM frequent, range(1, 4) AS firsts (first), range(2, 5) AS lasts (last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words)
    GROUP BY ALL
),
survivors AS (
    SELECT scored.*, array_to_string(words, ' ') AS phrase
    FROM scored LEFT JOIN enclosed ON enclosed.lang = scored.lang AND part = words
    WHERE 100 * coalesce(around, 0) < 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM survivors JOIN totals USING (lang)
QUALIFY rank <= 2000
