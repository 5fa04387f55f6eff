-- The four cosine measures.
WITH entries (measure, end_yr, country, item, value) AS (
    SELECT 'rca', end_yr, origin, cmd, rca FROM rca_by_period
    UNION ALL SELECT 'imports', * FROM import_product_shares
    UNION ALL SELECT 'export_destination', * EXCLUDE (trade_value) FROM export_destination_shares
    UNION ALL SELECT 'import_origin', * FROM import_origin_shares
), lengths AS (
    SELECT measure, end_yr, country, sqrt(sum(value * value)) AS size FROM entries GROUP BY ALL
), dots AS (
    SELECT measure, end_yr, a.country AS origin, b.country AS destination,
           sum(a.value * b.value) AS dot
    FROM entries a JOIN entries b USING (measure, end_yr, item)
    WHERE a.country <> b.country GROUP BY ALL
), pairs AS (
    SELECT measure, end_yr, a.country AS origin, b.country AS destination, a.size * b.size AS sizes
    FROM lengths a JOIN lengths b USING (measure, end_yr)
)
SELECT measure, end_yr, origin, destination, coalesce(dot / sizes, 0) AS similarity
FROM pairs LEFT JOIN dots USING (measure, end_yr, origin, destination)
