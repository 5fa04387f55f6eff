WITH feature_values AS (
    UNPIVOT (FROM training_rows QUALIFY yr > min(yr) OVER (PARTITION BY target_no))
    ON rca, export_destination, intensity, imports, import_origin, distance, origin_average,
       cmd_average
    INTO NAME feature VALUE x
), sides AS (
    SELECT target_no, years.yr, feature, x, v.yr = years.yr AS is_own
    FROM (SELECT DISTINCT target_no, yr FROM feature_values) years
    JOIN feature_values v USING (target_no)
    WHERE v.yr = years.yr OR v.yr < years.yr AND new_export IS NOT NULL
), shares AS (
    SELECT *,
        sum(is_own::INT) OVER so_far / sum(is_own::INT) OVER whole AS own_share,
        sum(1 - is_own::INT) OVER so_far / sum(1 - is_own::INT) OVER whole AS earlier_share
    FROM sides
    WINDOW whole AS (PARTITION BY target_no, yr, feature),
        so_far AS (PARTITION BY target_no, yr, feature ORDER BY x)
)
SELECT target_no, yr, feature,
    count(*) FILTER (is_own) AS cases,
    count(*) FILTER (NOT is_own) AS earlier_cases,
    max(abs(own_share - earlier_share)) AS max_gap,
    (avg(x) FILTER (is_own) - avg(x) FILTER (NOT is_own))
        / if(count(DISTINCT x) FILTER (NOT is_own) > 1, stddev_pop(x) FILTER (NOT is_own), 1)
        AS mean_shift
FROM shares
GROUP BY target_no, yr, feature
HAVING cases > 0 AND earlier_cases > 0
