SELECT file_name, count(*) AS deliveries,
       arg_min(file_id, (arrived_at, file_id)) AS first_file_id,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       (epoch_us(max(arrived_at)) - epoch_us(min(arrived_at))) / 3600000000e0 AS replay_hours
FROM feed_files
GROUP BY file_name
HAVING count(*) >= 2
