SELECT incident_id, attack_type, vulnerability_type
FROM incidents
WHERE NOT regexp_matches(concat(attack_type, vulnerability_type), '[: \x09-\x0D]') AND vulnerability_type <> ''
