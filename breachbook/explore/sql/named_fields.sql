SELECT file_id, byte_offset, raw[1] AS country, raw[2] AS year, raw[3] AS attack_type,
       raw[4] AS target_industry, raw[5] AS financial_loss, raw[6] AS affected_users, raw[7] AS attack_source,
       raw[8] AS vulnerability_type, raw[9] AS defense_mechanism, raw[10] AS resolution_hours
FROM {{sources/split_lines}}
