-- uses: silver_rows
SELECT transaction_id, customer_id, event_ts, velocity_24h AS reported_velocity,
       recomputed AS recomputed_velocity, velocity_24h - recomputed AS difference
FROM (
  SELECT *,
         count(*) OVER (PARTITION BY customer_id ORDER BY event_ts
                        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
         - count(*) OVER (PARTITION BY customer_id, event_ts) AS recomputed
  FROM silver_rows
  WHERE event_ts IS NOT NULL AND customer_id IS NOT NULL
) v
