SELECT * FROM {{explore/source_counts}}
QUALIFY row_number() OVER (PARTITION BY target_industry ORDER BY incident_count DESC, attack_source NULLS LAST) = 1
