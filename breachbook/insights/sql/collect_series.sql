SELECT country, vulnerability_type, list(year ORDER BY year) AS years, list(n ORDER BY year) AS counts,
       sum(n)::BIGINT AS total_count
FROM (SELECT country, vulnerability_type, year, count(*) AS n FROM incidents WHERE year IS NOT NULL GROUP BY ALL)
GROUP BY ALL
