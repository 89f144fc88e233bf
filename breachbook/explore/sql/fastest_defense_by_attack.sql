SELECT attack_type, defense_mechanism, sum(resolution_hours)::DOUBLE / count(*) AS avg_hours
FROM incidents
WHERE resolution_hours IS NOT NULL
GROUP BY attack_type, defense_mechanism
QUALIFY row_number() OVER (PARTITION BY attack_type ORDER BY avg_hours, defense_mechanism NULLS LAST) = 1
