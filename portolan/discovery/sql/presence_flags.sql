-- Per kind of presence, listed country and listed product, one flag for every year.
WITH present (kind, country, cmd, yr) AS (
    SELECT 'exports', origin, cmd, yr FROM trade_flows WHERE trade_value > 100
    UNION SELECT 'imports', destination, cmd, yr FROM trade_flows WHERE trade_value > 100
    UNION SELECT 'advantage', origin, cmd, yr FROM yearly_advantage WHERE has_advantage
), seen AS (SELECT kind, country, cmd, list(yr) AS years FROM present GROUP BY ALL),
pairs AS (
    SELECT code AS cmd, unnest((SELECT list(code) FROM country_list_clean)) AS country
    FROM product_dimension
), grid AS (
    SELECT *, unnest(['exports', 'imports', 'advantage']) AS kind,
           (SELECT generate_series(min(yr), max(yr)) FROM trade_flows) AS span
    FROM pairs
)
SELECT kind, country, cmd, span[1]::INT AS first_yr,
       [coalesce(list_contains(years, y), false)::INT FOR y IN span] AS flags
FROM grid LEFT JOIN seen USING (kind, country, cmd)
