WITH pairs AS (
    SELECT file_id,
           lag(file_id) OVER (PARTITION BY file_path ORDER BY received_at, file_id)
               AS previous_file_id
    FROM incident_files
    QUALIFY previous_file_id IS NOT NULL
), signed AS (
    SELECT pairs.*, records.* EXCLUDE (file_id, byte_offset),
           CASE WHEN records.file_id = pairs.file_id THEN 1 ELSE -1 END AS sign
    FROM pairs JOIN {{sources/records}} AS records
      ON records.file_id IN (pairs.file_id, pairs.previous_file_id)
)
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS count_change
FROM signed
GROUP BY ALL
HAVING sum(sign) <> 0
