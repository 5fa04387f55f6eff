WITH cases AS (
    SELECT target_no, yr, new_export AS label, cmd_average AS p,
           avg(new_export) OVER (PARTITION BY target_no, yr ORDER BY cmd_average DESC) AS hit_share,
           rank() OVER rising + count(*) OVER rising AS twice_rank
    FROM training_rows WHERE new_export IS NOT NULL
    WINDOW rising AS (PARTITION BY target_no, yr ORDER BY cmd_average)
)
SELECT target_no, yr, count(*) AS cases, sum(label)::BIGINT AS positives,
       (sum(label * twice_rank) - positives * (positives + 1)) / 2
           / nullif(positives * sum(1 - label), 0) AS roc_auc,
       avg(hit_share) FILTER (label = 1) AS average_precision,
       avg(-ln(greatest(if(label = 1, p, 1 - p), 1e-15))) AS log_loss
FROM cases GROUP BY target_no, yr
