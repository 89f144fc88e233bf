SELECT file_id, count(*) FILTER (is_record) AS record_count, count(reason) AS bad_count,
       coalesce(sum(financial_loss) FILTER (is_record), 0)::DECIMAL(28, 2) AS total_loss
FROM {{sources/classified_lines}}
WHERE is_record OR reason IS NOT NULL
GROUP BY file_id
