-- Each incident's latest change, retractions included.
SELECT * FROM incident_updates
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY changed_at DESC, update_id DESC) = 1
