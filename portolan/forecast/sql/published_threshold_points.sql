WITH thresholds AS (
    SELECT DISTINCT target_no,
           unnest([0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.25]::DOUBLE[]) AS threshold
    FROM published_roc_curve
)
SELECT t.*, score AS cutoff, tpr, fpr, true_positives + false_positives AS flagged,
       true_positives / flagged AS hit_share
FROM thresholds t ASOF LEFT JOIN published_roc_curve c ON c.target_no = t.target_no
    AND threshold > score
