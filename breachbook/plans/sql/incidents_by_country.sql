SELECT trimmed[1] AS country, count(*) AS incident_count,
       trimmed[1] || chr(9) || count(*) AS report_line
FROM {{sources/split_lines}}
WHERE NOT opens_with_heading AND field_count >= 1
GROUP BY trimmed[1]
