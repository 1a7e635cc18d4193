-- uses: gold_rows
-- Gold features scaled by the latest stored segmentation model, one row per
-- (customer, feature), with that feature's centroid coordinate per segment.
WITH model AS (
  SELECT * FROM segment_models
  WHERE model_version = (SELECT arg_max(model_version, fitted_at) FROM segment_models)
), long_features AS (
  UNPIVOT (
    SELECT customer_id,
           coalesce(CAST(transaction_count AS DOUBLE), 0e0) AS transaction_count, coalesce(total_amount, 0e0) AS total_amount,
           coalesce(avg_amount, 0e0) AS avg_amount, coalesce(avg_velocity_24h, 0e0) AS avg_velocity_24h,
           coalesce(CAST(late_payment_count AS DOUBLE), 0e0) AS late_payment_count,
           coalesce(avg_balance_ratio, 0e0) AS avg_balance_ratio, coalesce(fraud_rate, 0e0) AS fraud_rate,
           coalesce(income, 0e0) AS income, coalesce(age, 0e0) AS age
    FROM gold_rows
  ) ON transaction_count, total_amount, avg_amount, avg_velocity_24h, late_payment_count, avg_balance_ratio,
       fraud_rate, income, age INTO NAME feature VALUE value
)
SELECT l.customer_id, m.feature_position, m.segment_id,
       (l.value - m.feature_mean) / CASE WHEN m.feature_std IS NULL OR m.feature_std = 0 THEN 1e0 ELSE m.feature_std END AS z,
       m.center
FROM long_features l JOIN model m ON m.feature = l.feature
