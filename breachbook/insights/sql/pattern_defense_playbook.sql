WITH timed AS (
    SELECT * FROM incidents
    WHERE attack_type IS NOT NULL AND vulnerability_type IS NOT NULL AND resolution_hours IS NOT NULL
), commonest AS (
    SELECT target_industry,
           (row_number() OVER (PARTITION BY target_industry ORDER BY count(*) DESC, attack_type, vulnerability_type)
           )::INTEGER AS pattern_rank,
           attack_type, vulnerability_type, count(*) AS incident_count, avg(resolution_hours) AS avg_hours
    FROM timed
    WHERE target_industry IS NOT NULL
    GROUP BY target_industry, attack_type, vulnerability_type
    QUALIFY pattern_rank <= 3
), fastest AS (
    SELECT attack_type, vulnerability_type, defense_mechanism AS best_defense,
           sum(resolution_hours)::DOUBLE / count(*) AS best_defense_hours
    FROM timed
    WHERE defense_mechanism IS NOT NULL
    GROUP BY attack_type, vulnerability_type, defense_mechanism
    HAVING count(*) >= 5
    QUALIFY row_number() OVER (PARTITION BY attack_type, vulnerability_type
                               ORDER BY best_defense_hours, defense_mechanism) = 1
)
SELECT commonest.*, best_defense, best_defense_hours
FROM commonest LEFT JOIN fastest USING (attack_type, vulnerability_type)
