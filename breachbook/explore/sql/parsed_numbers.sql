SELECT file_id, byte_offset, year, financial_loss, affected_users::INTEGER AS affected_users, resolution_hours
FROM {{sources/classified_lines}}
