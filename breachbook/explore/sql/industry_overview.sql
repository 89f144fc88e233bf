SELECT target_industry, count(*) AS incident_count,
       coalesce(sum(financial_loss), 0)::DECIMAL(28, 2) AS total_loss,
       avg(resolution_hours) AS avg_hours, max(affected_users) AS most_users
FROM incidents
GROUP BY ALL
