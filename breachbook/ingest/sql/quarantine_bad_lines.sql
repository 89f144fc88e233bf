SELECT file_id, byte_offset, reason, field_count, line
FROM {{sources/classified_lines}}
WHERE reason IS NOT NULL
