SELECT vulnerability_type, min(year) AS first_year, max(year) AS last_year, arg_min(n, year) AS first_count,
       arg_max(n, year) AS last_count, sum(n)::BIGINT AS total_count, count(*) AS periods
FROM (SELECT vulnerability_type, year, count(*) AS n FROM incidents WHERE year IS NOT NULL GROUP BY ALL)
GROUP BY ALL
