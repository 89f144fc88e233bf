SELECT attack_source, CASE WHEN arg_max(n, year) >= arg_min(n, year) THEN '▲' ELSE '▼' END AS direction,
       abs(arg_max(n, year) - arg_min(n, year)) / arg_min(n, year) * 100 AS magnitude
FROM (SELECT attack_source, year, count(*) AS n FROM incidents WHERE year IS NOT NULL GROUP BY ALL)
GROUP BY attack_source
