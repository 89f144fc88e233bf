WITH counts AS (
    SELECT year, country,
           count(*) FILTER (reported_at IS NULL OR reported_at < TIMESTAMPTZ '2025-07-01 00:00:00+00')
               AS published_count,
           count(*) AS incident_count
    FROM incidents
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT *, bool_or(incident_count > published_count) OVER (PARTITION BY year) AS reopened FROM counts
