SELECT file_id, byte_offset, year, financial_loss, affected_users::INTEGER AS affected_users, resolution_hours
FROM {{sources/classified_lines}} SEMI JOIN incident_files USING (file_id)
WHERE NOT is_header
QUALIFY bool_and(is_record) OVER (PARTITION BY file_id)
