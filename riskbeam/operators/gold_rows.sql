-- uses: silver_rows
-- Gold: one row per customer with exact sums and means, medians and the score.
SELECT *,
       round_even(100e0 * (0.34e0 * avg_balance_ratio + 0.28e0 * fraud_rate
                  + 0.22e0 * (CASE WHEN late_payment_count / (CASE WHEN transaction_count < 1 THEN 1 ELSE transaction_count END) > 1
                                   THEN 1e0
                                   ELSE late_payment_count / (CASE WHEN transaction_count < 1 THEN 1 ELSE transaction_count END) END)
                  + 0.16e0 * (CASE WHEN avg_velocity_24h / 20e0 > 1 THEN 1e0 ELSE avg_velocity_24h / 20e0 END)), 2)
           AS risk_score
FROM (
  SELECT customer_id,
         count(transaction_id) AS transaction_count,
         coalesce(CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE), 0e0) AS total_amount,
         CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount,
         CAST(sum(velocity_24h) AS DOUBLE) / nullif(count(velocity_24h), 0) AS avg_velocity_24h,
         CAST(coalesce(sum(late_payments), 0) AS BIGINT) AS late_payment_count,
         CAST(sum(CAST(balance_ratio AS DECIMAL(18, 4))) AS DOUBLE) / nullif(count(balance_ratio), 0)
             AS avg_balance_ratio,
         CAST(sum(fraud_flag) AS DOUBLE) / nullif(count(fraud_flag), 0) AS fraud_rate,
         max(default_label) AS default_label,
         CAST(median(income) AS DOUBLE) AS income,
         CAST(median(age) AS DOUBLE) AS age
  FROM silver_rows
  WHERE customer_id IS NOT NULL
  GROUP BY customer_id
) g
