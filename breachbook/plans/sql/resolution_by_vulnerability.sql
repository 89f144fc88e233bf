WITH summary AS (
    SELECT raw[8] AS vulnerability_type, sum(bare_integer[10]) AS hours, count(*) AS n
    FROM {{sources/split_lines}}
    WHERE NOT opens_with_heading AND bare_integer[10] IS NOT NULL
    GROUP BY ALL
)
SELECT vulnerability_type, hours::DOUBLE / n AS avg_hours, n AS incident_count,
       concat(vulnerability_type, chr(9), 'Avg Resolution Time: ',
              (sign(hours) * ((abs(hours * 200)::HUGEINT + n) // (2 * n)))::BIGINT * 0.01,
              ' hours, Total Attacks: ', n) AS report_line
FROM summary
