SELECT defense_mechanism, attack_source, n AS incident_count, hours[(50 * n + 99) // 100] AS p50_hours,
       hours[(90 * n + 99) // 100] AS p90_hours, hours[(99 * n + 99) // 100] AS p99_hours, hours[n] AS max_hours
FROM (SELECT defense_mechanism, attack_source, count(*) AS n, list_sort(list(resolution_hours)) AS hours
      FROM incidents
      WHERE resolution_hours IS NOT NULL
      GROUP BY ALL)
