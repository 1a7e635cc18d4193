-- uses: silver_rows
WITH months AS (
  SELECT *, CASE strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m') WHEN '2026-01' THEN 'b' WHEN '2026-03' THEN 'c' END AS side
  FROM silver_rows
), customers AS (
  SELECT side, customer_id,
         CAST(count(transaction_id) AS DOUBLE) AS transaction_count,
         coalesce(CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE), 0e0) AS total_amount,
         CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount,
         CAST(sum(velocity_24h) AS DOUBLE) / nullif(count(velocity_24h), 0) AS avg_velocity_24h,
         CAST(coalesce(sum(late_payments), 0) AS DOUBLE) AS late_payment_count,
         CAST(sum(CAST(balance_ratio AS DECIMAL(18, 4))) AS DOUBLE) / nullif(count(balance_ratio), 0) AS avg_balance_ratio,
         CAST(sum(fraud_flag) AS DOUBLE) / nullif(count(fraud_flag), 0) AS fraud_rate,
         CAST(median(income) AS DOUBLE) AS income,
         CAST(median(age) AS DOUBLE) AS age
  FROM months WHERE side IS NOT NULL
  GROUP BY side, customer_id
), long_rows AS (
  UNPIVOT customers ON transaction_count, total_amount, avg_amount, avg_velocity_24h, late_payment_count,
                       avg_balance_ratio, fraud_rate, income, age INTO NAME feature VALUE x
), totals AS (
  SELECT feature, count(*) FILTER (WHERE side = 'b') AS nb, count(*) FILTER (WHERE side = 'c') AS nc,
         avg(x) FILTER (WHERE side = 'b') AS mb, avg(x) FILTER (WHERE side = 'c') AS mc
  FROM long_rows GROUP BY feature
), steps AS (
  SELECT feature, x,
         sum(count(*) FILTER (WHERE side = 'b')) OVER (PARTITION BY feature ORDER BY x) AS b,
         sum(count(*) FILTER (WHERE side = 'c')) OVER (PARTITION BY feature ORDER BY x) AS c
  FROM long_rows GROUP BY feature, x
)
SELECT n.feature, coalesce(nb, 0) AS baseline_customers, coalesce(nc, 0) AS current_customers,
       any_value(mb) AS baseline_mean, any_value(mc) AS current_mean,
       max(abs(b / nullif(nb, 0) - c / nullif(nc, 0))) AS ks_distance
FROM (SELECT unnest(['transaction_count', 'total_amount', 'avg_amount', 'avg_velocity_24h', 'late_payment_count',
                     'avg_balance_ratio', 'fraud_rate', 'income', 'age']) AS feature) n
LEFT JOIN totals t ON n.feature = t.feature LEFT JOIN steps s ON n.feature = s.feature
GROUP BY n.feature, nb, nc
