WITH summary AS (
    SELECT raw[1] AS country, raw[9] AS defense_mechanism, sum(bare_integer[10]) AS hours, count(*) AS n
    FROM {{sources/split_lines}}
    WHERE NOT opens_with_heading AND bare_integer[10] IS NOT NULL
    GROUP BY ALL
)
SELECT country, defense_mechanism, hours::DOUBLE / n AS avg_hours,
       concat(country, chr(9), 'Best Defense: ', defense_mechanism, ' (Avg Time: ',
              (sign(hours) * ((abs(hours * 200)::HUGEINT + n) // (2 * n)))::BIGINT * 0.01,
              ' hours)') AS report_line
FROM summary
QUALIFY row_number() OVER (PARTITION BY country ORDER BY avg_hours, defense_mechanism) = 1
