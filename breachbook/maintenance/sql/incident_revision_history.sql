SELECT incident_id, version_number, update_id, valid_from, valid_to, financial_loss, resolution_hours
FROM {{maintenance/incident_versions}}
