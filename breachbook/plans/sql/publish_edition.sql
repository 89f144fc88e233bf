-- A first edition: nothing was published before it.
SELECT analysis, report_entry, 0::BIGINT AS before_count, count(*) AS after_count
FROM {{plans/run_all_reports}}
GROUP BY ALL
