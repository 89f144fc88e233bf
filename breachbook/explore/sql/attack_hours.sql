SELECT attack_type, avg(resolution_hours) AS avg_hours FROM incidents GROUP BY ALL
