WITH grid AS (
    SELECT end_yr, origin, cmd, coalesce(trade_value / product_total, 0) AS market_share
    FROM (SELECT DISTINCT end_yr, origin FROM period_advantage)
    JOIN (SELECT DISTINCT end_yr, cmd FROM period_advantage) USING (end_yr)
    LEFT JOIN period_advantage USING (end_yr, origin, cmd)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY end_yr, origin ORDER BY market_share) AS place
    FROM grid
), ranked AS (
    SELECT end_yr, origin, cmd,
           avg(place) OVER (PARTITION BY end_yr, origin, market_share) AS avg_rank
    FROM placed
)
SELECT *, coalesce(
    (avg_rank - min(avg_rank) OVER own)
        / nullif(max(avg_rank) OVER own - min(avg_rank) OVER own, 0),
    0
) AS scaled_rank
FROM ranked WINDOW own AS (PARTITION BY end_yr, origin)
