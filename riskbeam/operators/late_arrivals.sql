-- uses: parsed_feed
SELECT f.source_system, CAST(timezone('UTC', p.event_time) AS DATE) AS event_date,
       count(*) AS rows,
       count(*) FILTER (WHERE (epoch_us(f.arrived_at) - epoch_us(p.event_time)) / 3600000000e0 > 24e0) AS late_rows,
       max((epoch_us(f.arrived_at) - epoch_us(p.event_time)) / 3600000000e0) AS max_lag_hours
FROM parsed_feed p JOIN feed_files f ON f.file_id = p.file_id
WHERE p.event_time IS NOT NULL
GROUP BY ALL
