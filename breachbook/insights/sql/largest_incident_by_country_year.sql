SELECT country, year, incident_id, affected_users, attack_type, target_industry, financial_loss
FROM incidents
WHERE year IS NOT NULL AND affected_users IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY affected_users DESC, incident_id) = 1
