WITH updated AS (
    SELECT changed.* EXCLUDE (last_update_id), incidents.reported_at
    FROM {{maintenance/upsert_incident_updates}} AS changed LEFT JOIN incidents USING (incident_id)
), mapping AS (
    SELECT field_name AS field, label, canonical_label AS spelling
    FROM (WITH incidents AS (SELECT * FROM updated) SELECT * FROM {{quality/harmonize_labels}})
), unified AS (
    SELECT * REPLACE (
        (SELECT spelling FROM mapping WHERE field = 'country' AND label = country) AS country,
        (SELECT spelling FROM mapping WHERE field = 'attack_type' AND label = attack_type)
            AS attack_type,
        (SELECT spelling FROM mapping WHERE field = 'target_industry' AND label = target_industry)
            AS target_industry,
        (SELECT spelling FROM mapping WHERE field = 'attack_source' AND label = attack_source)
            AS attack_source,
        (SELECT spelling FROM mapping
         WHERE field = 'vulnerability_type' AND label = vulnerability_type) AS vulnerability_type,
        (SELECT spelling FROM mapping
         WHERE field = 'defense_mechanism' AND label = defense_mechanism) AS defense_mechanism)
    FROM updated
)
SELECT first(incident_id ORDER BY reported_at NULLS LAST, incident_id) AS incident_id,
       * EXCLUDE (incident_id, reported_at), count(*) AS copies
FROM unified
GROUP BY ALL
