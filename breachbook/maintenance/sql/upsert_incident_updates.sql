SELECT incident_id, country, year, attack_type, target_industry, financial_loss, affected_users,
       attack_source, vulnerability_type, defense_mechanism, resolution_hours, update_id AS last_update_id
FROM {{maintenance/deciding_updates}}
WHERE change_type <> 'retract'
UNION ALL
SELECT incident_id, country, year, attack_type, target_industry, financial_loss, affected_users,
       attack_source, vulnerability_type, defense_mechanism, resolution_hours, NULL
FROM incidents ANTI JOIN incident_updates USING (incident_id)
