SELECT attack_source, sum(financial_loss)::DECIMAL(28, 2) AS total_loss FROM incidents GROUP BY ALL
