SELECT * EXCLUDE (breakdown)
FROM {{plans/delivered_series}}
WHERE NOT regexp_matches(country || attack_type, '[| \x09-\x0D]') AND attack_type <> ''
