-- Each delivered line with its fields: as they stand, trimmed, and read as numbers.
-- Lists count from 1, so field 0 is raw[1].
WITH split AS (
    SELECT *,
           CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS raw
    FROM incident_lines
), cleaned AS (
    SELECT *, [regexp_replace(cell, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR cell IN raw[1:10]] AS trimmed
    FROM split
)
SELECT *,
       len(raw)::INTEGER AS field_count,
       byte_offset = 0 AND contains(line, 'Country') AS opens_with_heading,
       contains(line, 'Country') AND trimmed[3] IS NOT DISTINCT FROM 'Attack Type' AS is_header,
       [CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN TRY_CAST(cell AS INTEGER) END
        FOR cell IN raw[1:10]] AS bare_integer,
       [CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN TRY_CAST(cell AS INTEGER) END
        FOR cell IN trimmed] AS trimmed_integer,
       [CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(cell AS DECIMAL(30, 15)) END
        FOR cell IN trimmed] AS number
FROM cleaned
