SELECT attack_type, greatest(coalesce(max(affected_users), 0), 0) AS most_users FROM incidents GROUP BY ALL
