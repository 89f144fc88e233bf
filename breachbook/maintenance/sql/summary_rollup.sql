SELECT (3 - bit_count(grouping(country, attack_type, year)))::INTEGER AS depth, country, attack_type, year,
       count(*) AS incident_count, sum(financial_loss)::DECIMAL(28, 2) AS total_loss,
       avg(resolution_hours) AS avg_hours
FROM incidents
WHERE year IS NOT NULL AND financial_loss IS NOT NULL AND resolution_hours IS NOT NULL
GROUP BY ROLLUP (country, attack_type, year)
HAVING count(*) > 0
