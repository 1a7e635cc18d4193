-- uses: arrival_feed
SELECT file_id, line_no, transaction_id, customer_id, amount, income, age, channel, country,
       velocity_24h, late_payments, balance_ratio, fraud_flag, default_label, event_ts, memo
FROM arrival_feed WHERE first_rank = 1
