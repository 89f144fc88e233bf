WITH batches AS (
    SELECT TRUE AS archived, defense_mechanism, attack_source, resolution_hours
    FROM incidents WHERE resolution_hours IS NOT NULL
    UNION ALL
    SELECT FALSE, defense_mechanism, attack_source, resolution_hours FROM {{sources/records}}
)
SELECT defense_mechanism, attack_source, count(*) FILTER (archived) AS archive_count,
       count(*) FILTER (NOT archived) AS delivered_count, sum(resolution_hours)::BIGINT AS total_hours,
       avg(resolution_hours) AS avg_hours
FROM batches
GROUP BY ALL
