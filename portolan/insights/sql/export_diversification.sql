SELECT origin, yr, sum(value)::BIGINT AS export_value,
       count(*) FILTER (largest_flow > 100) AS products,
       count(*) FILTER (has_advantage) AS advantages,
       sum((value / origin_total) ^ 2) AS concentration, income_per_head
FROM yearly_advantage LEFT JOIN country_incomes USING (origin, yr) GROUP BY ALL
