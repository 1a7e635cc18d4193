-- uses: silver_rows
WITH customers AS (
  SELECT min(event_ts) AS start, min(event_ts) FILTER (default_label = 1) AS default_at
  FROM silver_rows WHERE event_ts IS NOT NULL GROUP BY customer_id
), last_days AS (
  SELECT CAST(date_trunc('month', start) AS DATE) AS cohort, default_at,
         CAST((epoch_us(coalesce(default_at, (SELECT max(event_ts) FROM silver_rows))) - epoch_us(start)) // 86400000000 AS INTEGER) AS day
  FROM customers
), defaults AS (
  SELECT cohort, day, count(*) AS defaults FROM last_days WHERE default_at IS NOT NULL GROUP BY cohort, day
), risk AS (
  SELECT d.cohort, d.day, count(*) AS at_risk, any_value(d.defaults) AS defaults
  FROM defaults d JOIN last_days l ON l.cohort = d.cohort AND l.day >= d.day
  GROUP BY d.cohort, d.day
)
SELECT cohort, day, at_risk, defaults,
       product(1 - CAST(defaults AS DOUBLE) / at_risk) OVER (PARTITION BY cohort ORDER BY day) AS surviving
FROM risk
