SELECT year,
       string_agg(
           concat(chr(10), pattern_rank, '. ', attack_type, ' with ', vulnerability_type, ' (Avg Resolution: ',
                  (sign(hours) * ((abs(hours * 200)::HUGEINT + n) // (2 * n)))::BIGINT * 0.01,
                  ' hours)'), '' ORDER BY pattern_rank) AS report_text
FROM {{plans/archive_top_patterns}}
GROUP BY year
