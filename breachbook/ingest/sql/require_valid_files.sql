SELECT file_id, count(*) FILTER (is_record) AS record_count, count(reason) AS bad_count,
       min(byte_offset) FILTER (reason IS NOT NULL) AS first_bad_offset, count(reason) = 0 AS accepted
FROM incident_files LEFT JOIN {{sources/classified_lines}} USING (file_id)
GROUP BY file_id
