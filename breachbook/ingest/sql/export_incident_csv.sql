SELECT incident_id,
       concat(country, ',', year, ',', attack_type, ',', target_industry, ',', financial_loss, ',',
              affected_users, ',', attack_source, ',', vulnerability_type, ',', defense_mechanism, ',',
              resolution_hours) AS line
FROM incidents
WHERE NOT regexp_matches(
    concat(country, attack_type, target_industry, attack_source, vulnerability_type, defense_mechanism),
    '[,\r\n]')
