WITH summary AS (
    SELECT trimmed[9] AS defense_mechanism, trimmed[7] AS attack_source,
           sum(trimmed_integer[10]) AS hours, count(*) AS n
    FROM {{sources/split_lines}}
    WHERE NOT opens_with_heading AND trimmed_integer[10] IS NOT NULL
    GROUP BY ALL
)
SELECT defense_mechanism, attack_source, hours::DOUBLE / n AS avg_hours, n AS incident_count,
       concat(defense_mechanism, ' - ', attack_source, chr(9), 'Avg Time: ',
              (sign(hours) * ((abs(hours * 200)::HUGEINT + n) // (2 * n)))::BIGINT * 0.01,
              ' h | Incidents: ', n) AS report_line
FROM summary
