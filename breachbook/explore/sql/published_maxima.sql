SELECT year || chr(9) || greatest(max(affected_users), 0) AS report_line
FROM incidents
WHERE year IS NOT NULL AND affected_users IS NOT NULL
GROUP BY year
