WITH years AS (
    SELECT target_no, min(yr) + 1 AS first_train_yr,
           max(yr) FILTER (new_export IS NOT NULL) AS last_train_yr,
           max(yr) FILTER (new_export IS NULL) AS predict_yr
    FROM training_rows GROUP BY ALL
)
SELECT years.*, count(*) AS stored_rows,
       count(new_export) FILTER (yr >= first_train_yr) AS train_rows,
       count(*) FILTER (yr >= first_train_yr AND new_export = 1) AS train_positives,
       count(*) FILTER (yr = predict_yr AND new_export IS NULL) AS predict_rows
FROM years JOIN training_rows USING (target_no) GROUP BY ALL
