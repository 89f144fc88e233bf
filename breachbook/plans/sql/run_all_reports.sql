SELECT 'incidents_by_country' AS analysis, report_line AS report_entry FROM {{plans/incidents_by_country}}
UNION ALL SELECT 'incidents_by_attack_type', report_line FROM {{plans/incidents_by_attack_type}}
UNION ALL SELECT 'token_occurrences', report_line FROM {{plans/token_occurrences}}
UNION ALL SELECT 'max_affected_users_by_year', report_line FROM {{plans/max_affected_users_by_year}}
UNION ALL SELECT 'resolution_by_vulnerability', report_line FROM {{plans/resolution_by_vulnerability}}
UNION ALL SELECT 'impact_by_industry', report_line FROM {{plans/impact_by_industry}}
UNION ALL SELECT 'stats_by_country_attack', report_line FROM {{plans/stats_by_country_attack}}
UNION ALL SELECT 'resolution_by_defense_source', report_line FROM {{plans/resolution_by_defense_source}}
UNION ALL SELECT 'costliest_country_by_attack', report_line FROM {{plans/costliest_country_by_attack}}
UNION ALL SELECT 'best_defense_by_country', report_line FROM {{plans/best_defense_by_country}}
UNION ALL
SELECT 'top_patterns_by_year',
       year || chr(9) || string_agg(
           concat(chr(10), pattern_rank, '. ', attack_type, ' with ', vulnerability_type, ' (Avg Resolution: ',
                  (sign(hours) * ((floor(abs(hours * 200))::HUGEINT + n) // (2 * n)))::BIGINT * 0.01,
                  ' hours)'), '' ORDER BY pattern_rank)
FROM {{plans/delivered_patterns}}
WHERE pattern_rank <= 3
GROUP BY year
UNION ALL
SELECT 'attack_trends',
       concat(country, '|', attack_type, chr(9), chr(10),
              'Period: ', first_year, '-', last_year, chr(10),
              'Total Occurrences: ', total_count, chr(10),
              'Yearly Breakdown:', chr(10), breakdown,
              'Trend: ', direction, ' ',
              ((abs(last_count - first_count) * 2000 + first_count) // (2 * first_count)) * 0.1,
              '% (', first_count, ' → ', last_count, ')', chr(10))
FROM {{plans/delivered_series}}
