WITH contents AS (
    SELECT file_id, received_at, list(line ORDER BY byte_offset) AS content
    FROM incident_lines JOIN incident_files USING (file_id)
    GROUP BY ALL
)
SELECT file_id,
       first_value(file_id) OVER (PARTITION BY content ORDER BY received_at, file_id) AS first_file_id,
       count(*) OVER (PARTITION BY content) AS copies, len(content) AS line_count
FROM contents
QUALIFY copies > 1
