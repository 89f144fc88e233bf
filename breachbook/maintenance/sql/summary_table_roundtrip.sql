SELECT country, year, attack_type, count(*) AS incident_count, count(financial_loss) AS loss_count,
       coalesce(sum(financial_loss), 0)::DECIMAL(28, 2) AS total_loss,
       count(resolution_hours) AS hours_count, coalesce(sum(resolution_hours), 0)::BIGINT AS total_hours,
       coalesce(avg(resolution_hours), 0) AS avg_hours
FROM incidents
GROUP BY ALL
