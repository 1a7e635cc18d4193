-- uses: stored_points
WITH d AS (
  SELECT customer_id, segment_id, sqrt(sum((z - center) * (z - center))) AS distance
  FROM stored_points GROUP BY customer_id, segment_id
)
SELECT customer_id, CAST(arg_min(segment_id, (distance, segment_id)) AS INTEGER) AS segment_id, min(distance) AS distance
FROM d GROUP BY customer_id
