WITH latest AS (
    SELECT * FROM incident_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY received_at DESC, file_id DESC) = 1
), contents AS (
    SELECT file_id, received_at, list(line ORDER BY byte_offset) AS content
    FROM incident_lines JOIN latest USING (file_id)
    GROUP BY ALL
), counted_lines AS (
    SELECT * FROM incident_lines
    WHERE file_id IN (SELECT first(file_id ORDER BY received_at, file_id) FROM contents GROUP BY content)
)
SELECT * FROM (WITH incident_lines AS (SELECT * FROM counted_lines) SELECT * FROM {{plans/run_all_reports}})
