-- The three most frequent attack patterns of each year in the archive.
SELECT year, attack_type, vulnerability_type, sum(resolution_hours) AS hours, count(*) AS n,
       (row_number() OVER (PARTITION BY year
                           ORDER BY count(*) DESC, attack_type NULLS LAST, vulnerability_type NULLS LAST)
       )::INTEGER AS pattern_rank
FROM incidents
WHERE year IS NOT NULL AND resolution_hours IS NOT NULL
GROUP BY year, attack_type, vulnerability_type
QUALIFY pattern_rank <= 3
