SELECT token, count(*) AS occurrences, token || chr(9) || count(*) AS report_line
FROM (SELECT unnest(string_split(line, ',')) AS token FROM incident_lines)
WHERE token = 'Brazil'
GROUP BY token
