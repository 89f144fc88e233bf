SELECT file_id, byte_offset, line FROM {{sources/split_lines}} WHERE field_count >= 10
