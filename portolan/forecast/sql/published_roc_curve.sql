SELECT DISTINCT target_no, score,
       (sum(new_export) OVER falling)::BIGINT AS true_positives,
       (sum(1 - new_export) OVER falling)::BIGINT AS false_positives,
       true_positives / nullif(sum(new_export) OVER (PARTITION BY target_no), 0) AS tpr,
       false_positives / nullif(sum(1 - new_export) OVER (PARTITION BY target_no), 0) AS fpr
FROM published_outcomes WINDOW falling AS (PARTITION BY target_no ORDER BY score DESC)
