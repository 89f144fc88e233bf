SELECT unnest(string_split(year || chr(9) || report_text, chr(10))) AS report_line
FROM {{plans/report_ranking}}
