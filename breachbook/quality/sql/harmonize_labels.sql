WITH forms AS (
    SELECT *, lower(nfc_normalize(regexp_replace(label, '^[\x00-\x20\xA0]+|[\x00-\x20\xA0]+$', '', 'g'))) AS form
    FROM {{sources/label_counts}}
)
SELECT field_name, label, incident_count,
       CASE WHEN form <> '' THEN
           first_value(label) OVER (PARTITION BY field_name, form ORDER BY incident_count DESC, label)
       END AS canonical_label
FROM forms
