SELECT country, count(*) AS incident_count, row_number() OVER (ORDER BY country NULLS LAST) AS position
FROM incidents
GROUP BY country
