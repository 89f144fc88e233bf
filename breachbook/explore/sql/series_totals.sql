SELECT country, attack_type, count(*) AS incident_count FROM incidents WHERE year IS NOT NULL GROUP BY ALL
