-- Takes one field after another off the front of each line, until nothing is left or none fits.
WITH RECURSIVE reading AS (
    SELECT file_id, byte_offset, []::VARCHAR[] AS cells, line || ',' AS rest
    FROM incident_lines
    WHERE contains(line, '"')
    UNION ALL
    SELECT file_id, byte_offset,
           list_append(cells, CASE WHEN cell[1] = '"' THEN replace(cell[2:-3], '""', '"') ELSE cell[:-2] END),
           rest[length(cell) + 1:]
    FROM (SELECT *, regexp_extract(rest, '^("([^"]|"")*"|[^",][^,]*|),') AS cell FROM reading)
    WHERE cell <> ''
), split AS (
    SELECT file_id, byte_offset, cells FROM reading WHERE rest = ''
    UNION ALL
    SELECT file_id, byte_offset, string_split(line, ',') FROM incident_lines WHERE NOT contains(line, '"')
), cleaned AS (
    SELECT *, [regexp_replace(cell, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR cell IN cells[1:10]] AS trimmed
    FROM split
), parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN TRY_CAST(cell AS INTEGER) END
            FOR cell IN trimmed] AS whole,
           CASE WHEN regexp_full_match(trimmed[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN round(TRY_CAST(trimmed[5] AS DECIMAL(30, 15)), 2) END AS loss
    FROM cleaned
)
SELECT file_id, byte_offset, nullif(trimmed[1], '') AS country, whole[2] AS year,
       nullif(trimmed[3], '') AS attack_type, nullif(trimmed[4], '') AS target_industry,
       loss::DECIMAL(18, 2) AS financial_loss, whole[6]::BIGINT AS affected_users,
       nullif(trimmed[7], '') AS attack_source, nullif(trimmed[8], '') AS vulnerability_type,
       nullif(trimmed[9], '') AS defense_mechanism, whole[10] AS resolution_hours
FROM parsed
WHERE whole[2] IS NOT NULL AND loss IS NOT NULL AND whole[6] IS NOT NULL AND whole[10] IS NOT NULL
