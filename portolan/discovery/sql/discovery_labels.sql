-- The labels of every kind of presence. Failed attempts are kept, and marked as such.
WITH runs AS (
    SELECT *, len(flags) - 2 AS last,
           list_min([i FOR i IN generate_series(3, len(flags)) IF flags[i - 2:i] = [0, 0, 0]])
               AS quiet,
           list_min([i FOR i IN generate_series(1, len(flags)) IF flags[i:i + 2] = [1, 1, 1]])
               AS start
    FROM presence_flags
), candidates AS (
    SELECT *, unnest(generate_series(4, coalesce(start, last))) AS i
    FROM runs WHERE quiet < coalesce(start, last)
)
SELECT kind, country, cmd, (first_yr + i - 1)::INT AS yr, coalesce(i = start, false)::INT AS label,
       start IS NULL AND list_contains(flags[quiet + 1:last], 1)
           AND NOT (flags[last] = 1 AND list_contains(flags[quiet + 1:last - 1], 1)) AS failed
FROM candidates
