-- The cases of the last labelled year that have a published score.
SELECT t.target_no, new_export, max(proba_pred) AS score
FROM mapped_training_rows t
JOIN training_year_range r ON r.target_no = t.target_no AND yr = last_train_yr
JOIN published_forecasts p ON p.target_no = t.target_no AND p.cmd = t.cmd AND p.origin = map_code
WHERE new_export IS NOT NULL GROUP BY t.target_no, t.origin, t.cmd, new_export
