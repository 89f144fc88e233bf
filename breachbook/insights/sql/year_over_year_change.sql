WITH yearly AS (
    SELECT country, attack_type, year, count(*) AS incident_count
    FROM incidents
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       coalesce(max(incident_count) OVER (series RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) AS previous_count,
       (incident_count - previous_count) / nullif(previous_count, 0) * 100 AS growth_pct,
       (sum(incident_count) OVER series)::BIGINT AS running_total
FROM yearly
WINDOW series AS (PARTITION BY country, attack_type ORDER BY year::BIGINT)
