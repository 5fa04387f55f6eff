WITH usable AS (
    FROM training_rows JOIN training_year_range USING (target_no)
    WHERE new_export IS NOT NULL AND yr >= first_train_yr
), tested AS (
    SELECT DISTINCT target_no, yr AS test_yr FROM usable
    QUALIFY yr > min(yr) OVER (PARTITION BY target_no)
)
SELECT target_no, test_yr, yr = test_yr AS is_test, origin, cmd, yr
FROM usable JOIN tested USING (target_no) WHERE yr <= test_yr
