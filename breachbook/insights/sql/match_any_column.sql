SELECT watchlist, token, field_name, incident_count AS occurrences
FROM (SELECT DISTINCT * FROM watch_tokens WHERE watchlist IS NOT NULL AND token <> '')
JOIN {{sources/label_counts}} ON label = token
