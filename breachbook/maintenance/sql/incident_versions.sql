-- Every version of every incident, with all its fields.
WITH entries AS (
    SELECT * EXCLUDE (reported_at), reported_at AS valid_from, 'archive' AS change_type FROM incidents
    UNION ALL BY NAME
    SELECT DISTINCT *, changed_at AS valid_from FROM incident_updates
), ended AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY incident_id ORDER BY changed_at NULLS FIRST, update_id)
              AS valid_to
    FROM entries
)
SELECT *, (row_number() OVER (PARTITION BY incident_id ORDER BY changed_at NULLS FIRST, update_id))::INTEGER
          AS version_number
FROM ended
WHERE change_type <> 'retract'
