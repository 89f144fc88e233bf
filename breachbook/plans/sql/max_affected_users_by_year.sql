WITH years AS (
    SELECT trimmed[2] AS year, greatest(max(trimmed_integer[6]), 0)::BIGINT AS max_affected_users
    FROM {{sources/split_lines}}
    WHERE NOT contains(line, 'Country') AND trimmed_integer[6] IS NOT NULL
    GROUP BY ALL
)
SELECT *, year || chr(9) || max_affected_users AS report_line FROM years
