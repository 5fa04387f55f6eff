WITH banded AS (
    SELECT *, list_max(
        [t FOR t IN [0, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.25]::DOUBLE[] IF t <= score]
    ) AS band_from
    FROM published_outcomes
)
SELECT target_no, band_from, count(*) AS cases, sum(new_export)::BIGINT AS positives,
       avg(score) AS mean_score, avg(new_export) AS observed_rate,
       avg((score - new_export) ^ 2) AS brier
FROM banded GROUP BY ALL
