SELECT incident_id, country, attack_type,
       row_number() OVER (ORDER BY country NULLS LAST, attack_type NULLS LAST, incident_id) AS list_position
FROM incidents
