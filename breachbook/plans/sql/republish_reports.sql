WITH early_lines AS (
    SELECT * FROM incident_lines
    WHERE file_id IN (SELECT file_id FROM incident_files
                      WHERE received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
), entries AS (
    SELECT *, false AS is_current
    FROM (WITH incident_lines AS (SELECT * FROM early_lines) SELECT * FROM {{plans/run_all_reports}})
    UNION ALL
    SELECT *, true FROM {{plans/run_all_reports}}
)
SELECT analysis, report_entry, count(*) FILTER (NOT is_current) AS before_count,
       count(*) FILTER (is_current) AS after_count
FROM entries
GROUP BY ALL
