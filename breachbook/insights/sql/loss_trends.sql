WITH yearly AS (
    SELECT country, target_industry, year, sum(financial_loss)::DECIMAL(28, 2) AS loss
    FROM incidents
    WHERE year IS NOT NULL AND financial_loss IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT country, target_industry, min(year) AS first_year, max(year) AS last_year,
           arg_min(loss, year) AS first_loss, arg_max(loss, year) AS last_loss,
           sum(loss)::DECIMAL(28, 2) AS total_loss
    FROM yearly
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT *, CASE WHEN first_loss > 0 THEN (last_loss - first_loss)::DOUBLE / first_loss::DOUBLE * 100 END AS growth_pct,
       CASE WHEN last_loss >= first_loss THEN '▲' ELSE '▼' END AS direction
FROM series
