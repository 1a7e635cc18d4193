WITH rows AS (
  SELECT t.*, f.arrived_at,
         CASE WHEN f.arrived_at < TIMESTAMPTZ '2026-02-15 00:00:00+00' THEN 1 ELSE 2 END AS batch
  FROM txn_feed t LEFT JOIN feed_files f ON f.file_id = t.file_id
)
SELECT CAST(batch AS INTEGER) AS batch,
       row_number() OVER (ORDER BY batch, arrived_at NULLS LAST, file_id, line_no) AS seq,
       file_id, line_no, transaction_id, customer_id, amount, income, age, channel, country, velocity_24h,
       late_payments, balance_ratio, fraud_flag, default_label, event_ts, memo
FROM rows
