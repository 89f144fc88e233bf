WITH series AS (
    SELECT country, attack_type, histogram(year) AS counts
    FROM incidents
    WHERE year BETWEEN 2016 AND 2025
    GROUP BY ALL
    HAVING count(DISTINCT year) >= 2
), points AS (
    SELECT country, attack_type, year, coalesce(counts[year::INTEGER], 0) AS n
    FROM (SELECT *, unnest(range(2016, 2026)) AS year FROM series)
)
SELECT country, attack_type, sum(n)::BIGINT AS total_count, round(regr_slope(n, year), 6) AS slope,
       round(greatest(regr_intercept(n, year - 2026), 0), 6) AS forecast_count
FROM points
GROUP BY ALL
