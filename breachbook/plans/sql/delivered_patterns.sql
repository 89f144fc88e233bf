-- Every attack pattern of every year in the delivered lines, ranked by frequency.
WITH summary AS (
    SELECT raw[2] AS year, raw[3] AS attack_type, raw[8] AS vulnerability_type,
           sum(number[10]) AS hours, count(*) AS n
    FROM {{sources/split_lines}}
    WHERE NOT opens_with_heading AND number[10] IS NOT NULL
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY year ORDER BY n DESC, attack_type, vulnerability_type))::INTEGER
          AS pattern_rank
FROM summary
