SELECT trimmed[3] AS attack_type, count(*) AS incident_count,
       trimmed[3] || chr(9) || count(*) AS report_line
FROM {{sources/split_lines}}
WHERE trimmed[3] <> 'Attack Type'
GROUP BY trimmed[3]
