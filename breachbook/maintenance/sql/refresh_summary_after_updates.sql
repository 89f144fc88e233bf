WITH refreshed AS (
    SELECT country, attack_type, count(*) AS incident_count,
           coalesce(sum(financial_loss), 0)::DECIMAL(28, 2) AS total_loss,
           greatest(coalesce(max(affected_users), 0), 0) AS max_affected_users
    FROM {{maintenance/upsert_incident_updates}}
    GROUP BY ALL
), archived AS (
    SELECT country, attack_type, count(*) AS n FROM incidents GROUP BY ALL
)
SELECT refreshed.*, incident_count - coalesce(n, 0) AS count_change
FROM refreshed
LEFT JOIN archived ON refreshed.country IS NOT DISTINCT FROM archived.country
                  AND refreshed.attack_type IS NOT DISTINCT FROM archived.attack_type
