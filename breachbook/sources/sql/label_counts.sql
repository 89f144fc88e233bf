-- The number of incidents per label column and non-null value.
SELECT field_name, label, count(*) AS incident_count
FROM incidents UNPIVOT (label FOR field_name IN (
    country, attack_type, target_industry, attack_source, vulnerability_type, defense_mechanism))
GROUP BY ALL
