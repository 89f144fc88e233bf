SELECT incident_id, replace(round(financial_loss::DECIMAL(19, 2), 1)::VARCHAR, '.', ',') AS loss_text FROM incidents
