-- Each delivered line with its ten typed fields and, if it is bad, the reason.
WITH typed AS (
    SELECT file_id, byte_offset, feed, line, field_count, is_header,
           nullif(trimmed[1], '') AS country,
           trimmed_integer[2] AS year,
           nullif(trimmed[3], '') AS attack_type,
           nullif(trimmed[4], '') AS target_industry,
           round(number[5], 2)::DECIMAL(18, 2) AS financial_loss,
           trimmed_integer[6]::BIGINT AS affected_users,
           nullif(trimmed[7], '') AS attack_source,
           nullif(trimmed[8], '') AS vulnerability_type,
           nullif(trimmed[9], '') AS defense_mechanism,
           trimmed_integer[10] AS resolution_hours
    FROM {{sources/split_lines}}
), judged AS (
    SELECT *,
           CASE WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
                WHEN field_count < 10 THEN 'short'
                WHEN year IS NULL THEN 'bad_year'
                WHEN financial_loss IS NULL THEN 'bad_loss'
                WHEN affected_users IS NULL THEN 'bad_users'
                WHEN resolution_hours IS NULL THEN 'bad_hours' END AS fault
    FROM typed
)
SELECT *, fault IS NULL AS is_record, CASE WHEN NOT is_header THEN fault END AS reason
FROM judged
