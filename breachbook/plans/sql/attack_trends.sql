SELECT * EXCLUDE (breakdown) FROM {{plans/delivered_series}}
