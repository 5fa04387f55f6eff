WITH stamped AS (
    SELECT coalesce(row_count, 0) AS received,
           CASE WHEN length(time_stamp) = 24
                THEN try_strptime(replace(time_stamp[5:], '  ', ' '), '%b %-d %H:%M:%S %Y') END
                    AS moment
    FROM api_calls
)
SELECT date_trunc('hour', moment) AS hour_start, count(*) AS calls,
       count(*) FILTER (received = 0) AS failed_calls, sum(received)::BIGINT AS rows_received
FROM stamped GROUP BY ALL
