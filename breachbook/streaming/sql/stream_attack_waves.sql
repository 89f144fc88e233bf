WITH openings AS (
    SELECT country, attack_type, changed_at,
           coalesce(changed_at > lag(changed_at) OVER (PARTITION BY country, attack_type ORDER BY changed_at)
                                 + INTERVAL 60 MINUTE, TRUE) AS leads
    FROM {{streaming/timely_updates}}
    WHERE change_type = 'open' AND country IS NOT NULL AND attack_type IS NOT NULL
), numbered AS (
    SELECT *, sum(leads::INTEGER) OVER (PARTITION BY country, attack_type ORDER BY changed_at) AS wave
    FROM openings
)
SELECT country, attack_type, min(changed_at) AS wave_start, max(changed_at) AS wave_end, count(*) AS opened_count
FROM numbered
GROUP BY country, attack_type, wave
HAVING count(*) >= 3
