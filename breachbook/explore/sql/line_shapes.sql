SELECT file_id, byte_offset, field_count, raw[1] AS first_field, raw[-1] AS last_field
FROM {{sources/split_lines}}
