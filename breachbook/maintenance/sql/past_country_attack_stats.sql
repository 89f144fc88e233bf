SELECT country, attack_type, avg(resolution_hours) AS avg_hours,
       sum(financial_loss)::DECIMAL(28, 2) AS total_loss, count(*) AS incident_count
FROM {{maintenance/incident_versions}}
WHERE coalesce(valid_from <= TIMESTAMPTZ '2025-12-15 00:00:00+00', TRUE)
  AND coalesce(valid_to > TIMESTAMPTZ '2025-12-15 00:00:00+00', TRUE)
  AND resolution_hours IS NOT NULL AND financial_loss IS NOT NULL
GROUP BY ALL
