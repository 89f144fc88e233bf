SELECT * EXCLUDE (report_line) FROM {{plans/stats_by_country_attack}}
