WITH yearly AS (
    SELECT country, attack_type, year, count(*) AS n FROM incidents WHERE year IS NOT NULL GROUP BY ALL
), series AS (
    SELECT country, attack_type, min(year) AS first_year, max(year) AS last_year, sum(n) AS total_count,
           arg_min(n, year) AS first_count, arg_max(n, year) AS last_count,
           string_agg(concat('  ', year, ': ', n, ' attacks', chr(10)), '' ORDER BY year) AS breakdown
    FROM yearly
    GROUP BY country, attack_type
    HAVING count(*) >= 2
)
SELECT country, attack_type,
       concat(chr(10), 'Period: ', first_year, '-', last_year, chr(10),
              'Total Occurrences: ', total_count, chr(10),
              'Yearly Breakdown:', chr(10), breakdown,
              'Trend: ', CASE WHEN last_count >= first_count THEN '▲' ELSE '▼' END, ' ',
              ((abs(last_count - first_count) * 2000 + first_count) // (2 * first_count)) * 0.1,
              '% (', first_count, ' → ', last_count, ')', chr(10)) AS report_text
FROM series
