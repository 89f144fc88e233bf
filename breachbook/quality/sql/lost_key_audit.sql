WITH checks (analysis, field_name, separator) AS (
    VALUES ('patterns', 'attack_type', ':'), ('patterns', 'vulnerability_type', ':'),
           ('trends', 'country', '|'), ('trends', 'attack_type', '|')
)
SELECT analysis, field_name, label, incident_count,
       incident_count / (SELECT count(*) FROM incidents) AS share
FROM {{sources/label_counts}} JOIN checks USING (field_name)
WHERE contains(label, separator) OR regexp_matches(label, '[ \x09-\x0D]')
