SELECT *, incident_count / sum(incident_count) OVER (PARTITION BY target_industry) AS industry_share,
       industry_share / (sum(incident_count) OVER (PARTITION BY attack_type) / sum(incident_count) OVER ()) AS lift
FROM (SELECT target_industry, attack_type, count(*) AS incident_count FROM incidents GROUP BY ALL)
