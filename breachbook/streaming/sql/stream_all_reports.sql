SELECT * FROM {{plans/run_all_reports}}
