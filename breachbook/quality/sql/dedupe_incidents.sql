SELECT incident_id, reported_at, count(*) OVER same AS copies
FROM incidents
WINDOW same AS (PARTITION BY country, year, attack_type, target_industry, financial_loss, affected_users,
       attack_source, vulnerability_type, defense_mechanism, resolution_hours)
QUALIFY row_number() OVER (same ORDER BY reported_at NULLS LAST, incident_id) = 1
