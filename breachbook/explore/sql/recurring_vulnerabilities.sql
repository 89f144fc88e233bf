SELECT vulnerability_type, count(DISTINCT year) AS periods, count(year) AS total_count
FROM incidents
GROUP BY ALL
HAVING periods >= 2
