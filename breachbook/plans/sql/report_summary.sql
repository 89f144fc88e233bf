WITH summary AS (
    SELECT country, attack_type, sum(resolution_hours) AS hours, sum(financial_loss) AS loss, count(*) AS n
    FROM incidents
    WHERE resolution_hours IS NOT NULL AND financial_loss IS NOT NULL
    GROUP BY ALL
)
SELECT country, attack_type, concat(country, ' - ', attack_type) AS report_key,
       concat('Avg Resolution Time: ',
              (sign(hours) * ((abs(hours * 200)::HUGEINT + n) // (2 * n)))::BIGINT * 0.01,
              ' hours, Total Loss: $', loss, 'M, Total Incidents: ', n) AS report_text
FROM summary
