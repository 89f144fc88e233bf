SELECT year, pattern_rank, attack_type, vulnerability_type, n AS incident_count,
       hours::DOUBLE / n AS avg_hours
FROM {{plans/delivered_patterns}}
WHERE pattern_rank <= 3
