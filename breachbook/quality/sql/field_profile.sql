WITH cells AS (
    SELECT unnest(range(10)) AS field_index, unnest(raw[1:10]) AS cell, unnest(trimmed) AS value,
           unnest(trimmed_integer) AS whole, unnest(number) AS amount, TRUE AS is_line
    FROM {{sources/split_lines}}
    WHERE NOT is_header
)
SELECT field_index::INTEGER AS field_index,
       count(is_line) - count(cell) AS absent_count,
       count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (value <> cell) AS padded_count,
       count(*) FILTER (value <> '' AND (field_index IN (1, 5, 9) AND whole IS NULL
                                         OR field_index = 4 AND amount IS NULL)) AS unparsable_count,
       count(DISTINCT nullif(value, '')) AS distinct_count,
       max(length(cell))::INTEGER AS max_length
FROM range(10) AS positions (field_index) LEFT JOIN cells USING (field_index)
GROUP BY ALL
