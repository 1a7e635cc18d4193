WITH versions AS (
  SELECT transaction_id, customer_id, amount, income, age, channel, country, velocity_24h, late_payments,
         balance_ratio, fraud_flag, default_label, event_ts, count(*) AS copies
  FROM txn_feed
  WHERE transaction_id IS NOT NULL
  GROUP BY ALL
), per_id AS (
  SELECT transaction_id, CAST(sum(copies) AS BIGINT) AS copies, count(*) AS versions,
         [CASE WHEN count(DISTINCT age) + max(CASE WHEN age IS NULL THEN 1 ELSE 0 END) > 1 THEN 'age' END,
          CASE WHEN count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) > 1 THEN 'amount' END,
          CASE WHEN count(DISTINCT balance_ratio) + max(CASE WHEN balance_ratio IS NULL THEN 1 ELSE 0 END) > 1 THEN 'balance_ratio' END,
          CASE WHEN count(DISTINCT channel) + max(CASE WHEN channel IS NULL THEN 1 ELSE 0 END) > 1 THEN 'channel' END,
          CASE WHEN count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) > 1 THEN 'country' END,
          CASE WHEN count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'customer_id' END,
          CASE WHEN count(DISTINCT default_label) + max(CASE WHEN default_label IS NULL THEN 1 ELSE 0 END) > 1 THEN 'default_label' END,
          CASE WHEN count(DISTINCT event_ts) + max(CASE WHEN event_ts IS NULL THEN 1 ELSE 0 END) > 1 THEN 'event_ts' END,
          CASE WHEN count(DISTINCT fraud_flag) + max(CASE WHEN fraud_flag IS NULL THEN 1 ELSE 0 END) > 1 THEN 'fraud_flag' END,
          CASE WHEN count(DISTINCT income) + max(CASE WHEN income IS NULL THEN 1 ELSE 0 END) > 1 THEN 'income' END,
          CASE WHEN count(DISTINCT late_payments) + max(CASE WHEN late_payments IS NULL THEN 1 ELSE 0 END) > 1 THEN 'late_payments' END,
          CASE WHEN count(DISTINCT velocity_24h) + max(CASE WHEN velocity_24h IS NULL THEN 1 ELSE 0 END) > 1 THEN 'velocity_24h' END
         ] AS all_fields
  FROM versions
  GROUP BY transaction_id
)
SELECT transaction_id, copies, versions, list_filter(all_fields, lambda f: f IS NOT NULL) AS fields
FROM per_id
WHERE versions >= 2
