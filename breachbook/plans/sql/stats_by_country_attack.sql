WITH summary AS (
    SELECT trimmed[1] AS country, trimmed[3] AS attack_type, sum(trimmed_integer[10]) AS hours,
           sum(round(number[5], 2))::DECIMAL(28, 2) AS total_loss, count(*) AS n
    FROM {{sources/split_lines}}
    WHERE NOT opens_with_heading AND number[5] IS NOT NULL AND trimmed_integer[10] IS NOT NULL
    GROUP BY ALL
)
SELECT country, attack_type, hours::DOUBLE / n AS avg_hours, total_loss, n AS incident_count,
       concat(country, ' - ', attack_type, chr(9), 'Avg Resolution Time: ',
              (sign(hours) * ((abs(hours * 200)::HUGEINT + n) // (2 * n)))::BIGINT * 0.01,
              ' hours, Total Loss: $', total_loss, 'M, Total Incidents: ', n) AS report_line
FROM summary
