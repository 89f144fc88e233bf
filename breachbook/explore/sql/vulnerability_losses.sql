SELECT vulnerability_type, count(financial_loss) AS loss_count, coalesce(avg(financial_loss), 0)::DOUBLE AS avg_loss
FROM incidents
GROUP BY ALL
