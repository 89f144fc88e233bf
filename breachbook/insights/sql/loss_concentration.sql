WITH running AS (
    SELECT country, financial_loss,
           count(*) OVER (PARTITION BY country) AS incident_count,
           sum(financial_loss) OVER (PARTITION BY country) AS total_loss,
           row_number() OVER largest_first AS taken, sum(financial_loss) OVER largest_first AS covered
    FROM incidents
    WHERE financial_loss > 0
    WINDOW largest_first AS (PARTITION BY country ORDER BY financial_loss DESC, incident_id)
)
SELECT country, incident_count, total_loss::DECIMAL(28, 2) AS total_loss, min(taken) AS top_count,
       min(covered)::DECIMAL(28, 2) AS top_loss, max(financial_loss) AS smallest_top_loss
FROM running
WHERE 5 * covered >= 4 * total_loss
GROUP BY ALL
