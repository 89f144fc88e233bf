WITH latest AS (
    SELECT file_path, file_id, count(*) OVER (PARTITION BY file_path) - 1 AS replaced_files
    FROM incident_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY received_at DESC, file_id DESC) = 1
)
SELECT file_path, file_id, replaced_files, count(byte_offset) AS record_count,
       coalesce(sum(financial_loss), 0)::DECIMAL(28, 2) AS total_loss
FROM latest LEFT JOIN {{sources/records}} USING (file_id)
GROUP BY ALL
