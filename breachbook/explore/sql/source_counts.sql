SELECT attack_source, target_industry, count(*) AS incident_count FROM incidents GROUP BY ALL
