SELECT origin, destination, yr,
       count(importer_value - exporter_value) AS both_sides,
       count(*) - count(exporter_value) AS importer_only,
       count(*) - count(importer_value) AS exporter_only,
       coalesce(sum(importer_value) FILTER (exporter_value IS NOT NULL), 0)::BIGINT
           AS importer_total,
       coalesce(sum(exporter_value) FILTER (importer_value IS NOT NULL), 0)::BIGINT
           AS exporter_total,
       coalesce(sum(abs(importer_value - exporter_value)), 0)::BIGINT AS abs_gap,
       CASE WHEN importer_total > 0 THEN abs_gap / importer_total END AS gap_ratio,
       coalesce(sum(trade_value) FILTER (importer_value IS NULL), 0)::BIGINT AS fallback_value
FROM mirror_flows GROUP BY origin, destination, yr
