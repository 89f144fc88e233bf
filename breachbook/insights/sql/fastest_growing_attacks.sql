WITH series AS (
    SELECT country, attack_type, arg_min(n, year) AS first_count, arg_max(n, year) AS last_count,
           sum(n)::BIGINT AS total_count, (last_count - first_count) / first_count * 100 AS growth_pct
    FROM (SELECT country, attack_type, year, count(*) AS n FROM incidents WHERE year IS NOT NULL GROUP BY ALL)
    GROUP BY country, attack_type
)
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY growth_pct DESC, total_count DESC, attack_type NULLS LAST)
       )::INTEGER AS growth_rank,
       attack_type, first_count, last_count, total_count, growth_pct
FROM series
WHERE growth_pct > 0
QUALIFY growth_rank <= 3
