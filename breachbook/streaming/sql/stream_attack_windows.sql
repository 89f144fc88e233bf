SELECT to_timestamp((floor(epoch(changed_at) / 21600) - step) * 21600) AS window_start, attack_type,
       count(*) AS opened_count, coalesce(sum(financial_loss), 0)::DECIMAL(28, 2) AS total_loss
FROM (SELECT *, unnest([0, 1, 2, 3]) AS step FROM {{streaming/timely_updates}} WHERE change_type = 'open')
GROUP BY ALL
