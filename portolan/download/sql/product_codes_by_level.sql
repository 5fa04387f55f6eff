WITH entries AS (
    FROM product_codes UNION ALL FROM product_chapters ANTI JOIN product_codes USING (id)
)
SELECT id, ((length(id) + 1) // 2 * 2)::INT AS code_level,
       regexp_replace(title, '^.*? - ', '', 's') AS cmd_name,
       row_number() OVER (PARTITION BY code_level ORDER BY id) - 1 AS list_index,
       list_index // 20 AS batch_no
FROM entries WHERE regexp_full_match(id, '[0-9]{1,6}')
