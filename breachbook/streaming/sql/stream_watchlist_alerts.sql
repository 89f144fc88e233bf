SELECT DISTINCT incident_id, watchlist, token
FROM (SELECT incident_id,
             unnest([country, attack_type, target_industry, attack_source, vulnerability_type,
                     defense_mechanism]) AS token
      FROM incident_updates)
JOIN watch_tokens USING (token)
WHERE watchlist IS NOT NULL AND token <> ''
