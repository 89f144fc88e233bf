SELECT feed, year(make_timestamp(epoch_us(received_at)))::INTEGER AS received_year,
       count(DISTINCT file_id) AS file_count,
       count(*) FILTER (is_record) AS record_count,
       count(reason) AS bad_count,
       record_count - count(DISTINCT line) FILTER (is_record) AS repeated_count,
       count(*) FILTER (is_record AND year < year(make_timestamp(epoch_us(received_at)))) AS late_count,
       bad_count / nullif(record_count + bad_count, 0) AS bad_share
FROM {{sources/classified_lines}} JOIN incident_files USING (file_id)
GROUP BY feed, received_year
