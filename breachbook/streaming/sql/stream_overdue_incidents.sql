WITH kept AS {{streaming/timely_updates}},
opened AS (
    SELECT incident_id, min(changed_at) AS opened_at FROM kept WHERE change_type = 'open' GROUP BY ALL
)
SELECT opened.incident_id, opened_at, changed_at AS closed_at,
       CASE WHEN change_type = 'retract' THEN 'retracted'
            WHEN change_type IS NOT NULL THEN 'resolved'
            WHEN (SELECT max(changed_at) FROM kept) > opened_at + INTERVAL 48 HOUR THEN 'overdue'
            ELSE 'pending' END AS status
FROM opened
LEFT JOIN kept ON kept.incident_id = opened.incident_id
              AND (change_type = 'retract' OR resolution_hours IS NOT NULL)
              AND changed_at BETWEEN opened_at AND opened_at + INTERVAL 48 HOUR
QUALIFY row_number() OVER (PARTITION BY opened.incident_id ORDER BY changed_at, update_id) = 1
