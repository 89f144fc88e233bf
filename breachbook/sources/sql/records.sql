-- The records among the delivered lines.
SELECT file_id, byte_offset, country, year, attack_type, target_industry, financial_loss,
       affected_users, attack_source, vulnerability_type, defense_mechanism, resolution_hours
FROM {{sources/classified_lines}}
WHERE is_record
