WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), places AS (
    SELECT lang, words, unnest(generate_series(1, len(words))) AS place
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), counts AS (
    SELECT lang, words[place:place + size - 1] AS words, count(*) AS f
    FROM places, generate_series(1, 3) AS sizes(size)
    WHERE place + size - 1 <= len(places.words)
    GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
), candidates AS (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10
), weakest AS (
    SELECT whole.*, head.f AS l, rest.f AS r,
           (1000000::HUGEINT * a * a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[:cut]
    JOIN counts AS rest ON rest.lang = whole.lang AND rest.words = whole.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, cut) = 1
), surroundings AS (
    SELECT lang, words[start:start + 1] AS words, max(a) AS longer,
           count(*) FILTER (start = 2) AS on_left, count(*) FILTER (start = 1) AS on_right
    FROM candidates, generate_series(1, 2) AS starts(start)
    WHERE len(candidates.words) = 3
    GROUP BY ALL
), whole_phrases AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM weakest LEFT JOIN surroundings USING (lang, words)
    WHERE longer IS NULL OR 100 * longer < 50 * a
)
SELECT lang,
       row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score,
       coalesce(on_left, 0) AS left_extensions,
       coalesce(on_right, 0) AS right_extensions
FROM whole_phrases JOIN totals USING (lang)
QUALIFY rank <= 2000
