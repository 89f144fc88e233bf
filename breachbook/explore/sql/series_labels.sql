SELECT country, attack_type, count(*) AS incident_count, concat(country, '|', attack_type) AS label
FROM incidents
GROUP BY country, attack_type
