WITH sections (first_chapter, name_1dg) AS (VALUES
    (1, 'Animals & animal products'), (6, 'Vegetable products'), (15, 'Foodstuffs'),
    (25, 'Mineral products'), (28, 'Chemicals and allied industries'), (39, 'Plastics & rubber'),
    (41, 'Hides, skins, leather & fur'), (44, 'Wood and wood/paper products'), (50, 'Textiles'),
    (64, 'Footwear & headgear'), (68, 'Stone & glass'), (72, 'Metals'),
    (84, 'Machinery/electrical'), (86, 'Transportation'), (90, 'Miscellaneous')
), products AS (
    SELECT p.id::BIGINT AS code, regexp_replace(p.title, '^.*? - ', '', 's') AS cmd_name,
           CASE WHEN regexp_full_match(h.parent, '[0-9]{2}') THEN h.parent END AS chapter
    FROM product_codes p LEFT JOIN product_codes h ON h.id = p.parent
    WHERE regexp_full_match(p.id, '[0-9]{6}')
)
SELECT code, cmd_name, chapter::INT AS code_2dg,
       regexp_replace(c.title, '^.*? - ', '', 's') AS name_2dg,
       (SELECT max_by(name_1dg, first_chapter) FROM sections WHERE first_chapter <= chapter::INT)
           AS name_1dg
FROM products LEFT JOIN product_chapters c ON c.id = chapter
