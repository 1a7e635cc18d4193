-- uses: parsed_feed
SELECT transaction_id, customer_id, amount, income, age, channel, country, velocity_24h, late_payments,
       balance_ratio, fraud_flag, default_label, timezone('UTC', event_time) AS event_ts
FROM parsed_feed
