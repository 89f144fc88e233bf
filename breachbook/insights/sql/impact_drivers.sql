WITH combinations AS (
    SELECT *
    FROM unnest(['country', 'attack_type', 'target_industry', 'attack_source',
                 'vulnerability_type', 'defense_mechanism'])
             WITH ORDINALITY AS fields(field_name, field_number),
         unnest(['financial_loss', 'affected_users', 'resolution_hours'])
             WITH ORDINALITY AS measures(measure_name, measure_number)
), cells AS (
    SELECT field_name, measure_name,
           [country, attack_type, target_industry, attack_source, vulnerability_type,
            defense_mechanism][field_number] AS label,
           [financial_loss::DECIMAL(22, 2), affected_users, resolution_hours][measure_number] AS x
    FROM incidents, combinations
), distances AS (
    SELECT *,
           (x * count(*) OVER everyone - sum(x) OVER everyone) / count(*) OVER everyone AS overall,
           (x * count(*) OVER peers - sum(x) OVER peers) / count(*) OVER peers AS own
    FROM cells
    WHERE x IS NOT NULL
    WINDOW everyone AS (PARTITION BY field_name, measure_name),
           peers AS (PARTITION BY field_name, measure_name, label)
), sums AS (
    SELECT field_name, measure_name, count(*) AS n, count(DISTINCT [label]) AS k,
           fsum(overall * overall) AS t, fsum(own * own) AS w
    FROM distances
    GROUP BY ALL
)
SELECT field_name, measure_name, coalesce(n, 0) AS incident_count, coalesce(k, 0) AS group_count,
       (t - w) / nullif(t, 0) AS explained_share,
       CASE WHEN k > 1 AND w > 0 THEN ((t - w) / (k - 1)) / (w / (n - k)) END AS f_ratio
FROM combinations LEFT JOIN sums USING (field_name, measure_name)
