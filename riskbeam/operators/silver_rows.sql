-- uses: arrival_feed
-- Silver: first copy per transaction, complete rows, parsed time, clipped measures.
SELECT transaction_id, customer_id,
       CASE WHEN amount < 0 THEN 0e0 ELSE amount END AS amount,
       income, age, channel, country,
       CASE WHEN velocity_24h < 0 THEN 0 ELSE velocity_24h END AS velocity_24h,
       late_payments, balance_ratio, fraud_flag, default_label,
       event_time AS event_ts,
       CASE WHEN (CASE WHEN amount < 0 THEN 0e0 ELSE amount END)
                 / (CASE WHEN income < 1 THEN 1e0 ELSE income END) > 10 THEN 10e0
            ELSE (CASE WHEN amount < 0 THEN 0e0 ELSE amount END)
                 / (CASE WHEN income < 1 THEN 1e0 ELSE income END) END AS amount_to_income,
       (CASE WHEN velocity_24h < 0 THEN 0 ELSE velocity_24h END) * (1e0 + balance_ratio)
           AS risk_velocity_interaction,
       file_id, arrived_at
FROM (
  SELECT a.transaction_id, a.customer_id,
         CASE WHEN isnan(a.amount) THEN NULL ELSE a.amount END AS amount,
         CASE WHEN isnan(a.income) THEN NULL ELSE a.income END AS income,
         a.age, a.channel, a.country, a.velocity_24h, a.late_payments,
         CASE WHEN isnan(a.balance_ratio) THEN NULL ELSE a.balance_ratio END AS balance_ratio,
         a.fraud_flag, a.default_label, a.event_time, a.file_id, a.arrived_at
  FROM arrival_feed a
  WHERE a.first_rank = 1
) s
WHERE customer_id IS NOT NULL AND amount IS NOT NULL
