WITH totals AS (
    SELECT country, count(*) AS incident_count, coalesce(sum(financial_loss), 0)::DECIMAL(28, 2) AS total_loss
    FROM incidents
    GROUP BY ALL
), attacks AS (
    SELECT country, attack_type
    FROM incidents
    WHERE attack_type IS NOT NULL
    GROUP BY country, attack_type
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, attack_type) = 1
), defenses AS (
    SELECT country, defense_mechanism, sum(resolution_hours)::DOUBLE / count(*) AS hours
    FROM incidents
    WHERE defense_mechanism IS NOT NULL AND resolution_hours IS NOT NULL
    GROUP BY country, defense_mechanism
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY hours, defense_mechanism) = 1
), growth AS (
    SELECT country, (arg_max(n, year) - arg_min(n, year)) / arg_min(n, year) * 100 AS growth_pct
    FROM (SELECT country, year, count(*) AS n FROM incidents WHERE year IS NOT NULL GROUP BY ALL)
    GROUP BY country
    HAVING count(*) >= 2
)
SELECT totals.*, attack_type AS top_attack_type, defense_mechanism AS best_defense,
       hours AS best_defense_hours, growth_pct
FROM totals
LEFT JOIN attacks ON attacks.country IS NOT DISTINCT FROM totals.country
LEFT JOIN defenses ON defenses.country IS NOT DISTINCT FROM totals.country
LEFT JOIN growth ON growth.country IS NOT DISTINCT FROM totals.country
