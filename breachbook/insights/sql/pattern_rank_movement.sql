WITH ranked AS (
    SELECT country, year,
           (row_number() OVER (PARTITION BY country, year
                               ORDER BY count(*) DESC, attack_type NULLS LAST, vulnerability_type NULLS LAST)
           )::INTEGER AS pattern_rank,
           attack_type, vulnerability_type, count(*) AS incident_count
    FROM incidents
    WHERE year IS NOT NULL
    GROUP BY country, year, attack_type, vulnerability_type
)
SELECT later.*, earlier.pattern_rank AS previous_rank, coalesce(earlier.incident_count, 0) AS previous_count
FROM ranked AS later
LEFT JOIN ranked AS earlier
       ON earlier.year::BIGINT + 1 = later.year
      AND earlier.country IS NOT DISTINCT FROM later.country
      AND earlier.attack_type IS NOT DISTINCT FROM later.attack_type
      AND earlier.vulnerability_type IS NOT DISTINCT FROM later.vulnerability_type
WHERE later.pattern_rank <= 3
