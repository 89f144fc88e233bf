-- The yearly counts of each country and attack type that the lines show in two or more years.
WITH yearly AS (
    SELECT raw[1] AS country, raw[3] AS attack_type, bare_integer[2] AS year, count(*) AS n
    FROM {{sources/split_lines}}
    WHERE NOT opens_with_heading AND field_count >= 4 AND raw[3] <> 'Attack Type'
      AND bare_integer[2] IS NOT NULL
    GROUP BY ALL
)
SELECT country, attack_type, min(year) AS first_year, max(year) AS last_year,
       sum(n)::BIGINT AS total_count, arg_min(n, year) AS first_count, arg_max(n, year) AS last_count,
       (last_count - first_count) / first_count::DOUBLE * 100 AS growth_pct,
       CASE WHEN last_count >= first_count THEN '▲' ELSE '▼' END AS direction,
       string_agg(concat('  ', year, ': ', n, ' attacks', chr(10)), '' ORDER BY year) AS breakdown
FROM yearly
GROUP BY country, attack_type
HAVING count(*) >= 2
