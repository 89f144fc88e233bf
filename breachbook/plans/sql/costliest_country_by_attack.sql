WITH summary AS (
    SELECT raw[3] AS attack_type, raw[1] AS country, sum(round(number[5], 2)) AS loss, count(*) AS n
    FROM {{sources/split_lines}}
    WHERE NOT opens_with_heading AND number[5] IS NOT NULL
    GROUP BY ALL
)
SELECT attack_type, country, loss::DOUBLE / n AS avg_loss,
       concat(attack_type, chr(9), 'Top Country: ', country, ' (Avg Loss: $',
              (sign(loss) * ((abs(loss * 200)::HUGEINT + n) // (2 * n)))::BIGINT * 0.01,
              'M)') AS report_line
FROM summary
WHERE loss > 0
QUALIFY row_number() OVER (PARTITION BY attack_type ORDER BY (loss * 100)::DOUBLE / n DESC, country) = 1
