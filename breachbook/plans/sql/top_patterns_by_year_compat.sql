SELECT year, (dense_rank() OVER by_count)::INTEGER AS pattern_rank, attack_type, vulnerability_type,
       n AS incident_count, hours::DOUBLE / n AS avg_hours
FROM {{plans/delivered_patterns}}
WHERE NOT regexp_matches(year || attack_type || vulnerability_type, '[: \x09-\x0D]')
  AND vulnerability_type <> ''
WINDOW by_count AS (PARTITION BY year ORDER BY n DESC)
QUALIFY dense_rank() OVER by_count <= 3
    AND row_number() OVER (PARTITION BY year, n ORDER BY attack_type, vulnerability_type) = 1
