SELECT country, vulnerability_type, count(*) AS incident_count,
       (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, vulnerability_type NULLS LAST)
       )::INTEGER AS rank
FROM incidents
GROUP BY country, vulnerability_type
QUALIFY rank <= 5
