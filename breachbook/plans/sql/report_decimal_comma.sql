WITH summary AS (
    SELECT defense_mechanism, attack_source, sum(resolution_hours) AS hours, count(*) AS n,
           (sign(hours) * ((abs(hours * 200)::HUGEINT + n) // (2 * n)))::BIGINT * 0.01 AS mean
    FROM incidents
    WHERE resolution_hours IS NOT NULL
    GROUP BY defense_mechanism, attack_source
)
SELECT defense_mechanism, attack_source,
       concat(defense_mechanism, ' - ', attack_source, chr(9),
              'Avg Time: ', replace(mean::VARCHAR, '.', ','), ' h | Incidents: ', n) AS report_line
FROM summary
