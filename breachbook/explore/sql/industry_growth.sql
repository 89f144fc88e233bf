SELECT target_industry, arg_min(n, year) AS first_count, arg_max(n, year) AS last_count,
       (last_count - first_count) / first_count * 100 AS growth_pct
FROM (SELECT target_industry, year, count(*) AS n FROM incidents WHERE year IS NOT NULL GROUP BY ALL)
GROUP BY target_industry
