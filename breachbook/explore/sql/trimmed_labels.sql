SELECT incident_id,
       regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country,
       regexp_replace(attack_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS attack_type,
       regexp_replace(target_industry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS target_industry,
       regexp_replace(attack_source, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS attack_source,
       regexp_replace(vulnerability_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS vulnerability_type,
       regexp_replace(defense_mechanism, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS defense_mechanism
FROM incidents
