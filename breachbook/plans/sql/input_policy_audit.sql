WITH verdicts AS (
    SELECT CASE WHEN opens_with_heading THEN 'header' WHEN field_count < 1 THEN 'dropped'
                ELSE 'used' END AS incidents_by_country,
           CASE WHEN trimmed[3] = 'Attack Type' THEN 'header' WHEN field_count < 3 THEN 'dropped'
                ELSE 'used' END AS incidents_by_attack_type,
           'used' AS token_occurrences,
           CASE WHEN contains(line, 'Country') THEN 'header' WHEN field_count < 6 THEN 'dropped'
                WHEN trimmed_integer[6] IS NULL THEN 'fatal'
                ELSE 'used' END AS max_affected_users_by_year,
           CASE WHEN opens_with_heading THEN 'header' WHEN bare_integer[10] IS NULL THEN 'fatal'
                ELSE 'used' END AS resolution_by_vulnerability,
           CASE WHEN opens_with_heading THEN 'header'
                WHEN number[5] IS NULL OR bare_integer[6] IS NULL THEN 'fatal'
                ELSE 'used' END AS impact_by_industry,
           CASE WHEN opens_with_heading THEN 'header'
                WHEN number[5] IS NULL OR trimmed_integer[10] IS NULL THEN 'dropped'
                ELSE 'used' END AS stats_by_country_attack,
           CASE WHEN opens_with_heading THEN 'header' WHEN trimmed_integer[10] IS NULL THEN 'dropped'
                ELSE 'used' END AS resolution_by_defense_source,
           CASE WHEN opens_with_heading THEN 'header' WHEN number[5] IS NULL THEN 'fatal'
                ELSE 'used' END AS costliest_country_by_attack,
           CASE WHEN opens_with_heading THEN 'header' WHEN bare_integer[10] IS NULL THEN 'fatal'
                ELSE 'used' END AS best_defense_by_country,
           CASE WHEN opens_with_heading THEN 'header' WHEN number[10] IS NULL THEN 'dropped'
                ELSE 'used' END AS top_patterns_by_year,
           CASE WHEN opens_with_heading THEN 'header'
                WHEN field_count < 4 OR raw[3] = 'Attack Type' THEN 'dropped'
                WHEN bare_integer[2] IS NULL THEN 'fatal'
                ELSE 'used' END AS attack_trends
    FROM {{sources/split_lines}}
), tallies AS (
    SELECT histogram(COLUMNS(*)) FROM verdicts
)
SELECT analysis,
       coalesce(tally['header'], 0)::BIGINT AS header_lines,
       coalesce(tally['dropped'], 0)::BIGINT AS dropped_lines,
       coalesce(tally['fatal'], 0)::BIGINT AS fatal_lines,
       coalesce(tally['used'], 0)::BIGINT AS used_lines
FROM tallies UNPIVOT INCLUDE NULLS (tally FOR analysis IN (COLUMNS(*)))
