SELECT country, vulnerability_type, count(*) AS incident_count,
       (dense_rank() OVER (PARTITION BY country ORDER BY count(*) DESC))::INTEGER AS rank
FROM incidents
GROUP BY country, vulnerability_type
QUALIFY rank <= 5
    AND row_number() OVER (PARTITION BY country, count(*) ORDER BY vulnerability_type NULLS LAST) = 1
