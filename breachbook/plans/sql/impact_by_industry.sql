WITH summary AS (
    SELECT raw[4] AS target_industry, sum(bare_integer[6]) AS users,
           sum(round(number[5], 2)) AS loss, count(*) AS n
    FROM {{sources/split_lines}}
    WHERE NOT opens_with_heading AND number[5] IS NOT NULL AND bare_integer[6] IS NOT NULL
    GROUP BY ALL
)
SELECT target_industry, users::DOUBLE / n AS avg_users, loss::DOUBLE / n AS avg_loss,
       concat(target_industry, chr(9), 'Avg Users: ',
              (sign(users) * ((abs(users * 200)::HUGEINT + n) // (2 * n)))::BIGINT * 0.01,
              ', Avg Loss: ',
              (sign(loss) * ((abs(loss * 200)::HUGEINT + n) // (2 * n)))::BIGINT * 0.01,
              'M') AS report_line
FROM summary
