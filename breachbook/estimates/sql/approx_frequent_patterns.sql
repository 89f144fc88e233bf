SELECT country, attack_type, vulnerability_type, count(*) AS estimated_count
FROM incidents
WHERE country IS NOT NULL AND attack_type IS NOT NULL AND vulnerability_type IS NOT NULL
GROUP BY country, attack_type, vulnerability_type
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
