SELECT country, defense_mechanism, sum(resolution_hours)::DOUBLE / count(*) AS avg_hours,
       count(*) AS incident_count
FROM {{maintenance/deciding_updates}}
WHERE change_type <> 'retract' AND resolution_hours IS NOT NULL
GROUP BY country, defense_mechanism
QUALIFY row_number() OVER (PARTITION BY country ORDER BY avg_hours, defense_mechanism NULLS LAST) = 1
