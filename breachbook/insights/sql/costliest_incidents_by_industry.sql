SELECT target_industry, year,
       (row_number() OVER (PARTITION BY target_industry, year ORDER BY financial_loss DESC, incident_id)
       )::INTEGER AS loss_rank,
       incident_id, country, attack_type, financial_loss
FROM incidents
WHERE year IS NOT NULL AND financial_loss IS NOT NULL
QUALIFY loss_rank <= 10
