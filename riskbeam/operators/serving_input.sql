-- uses: gold_rows
SELECT customer_id, transaction_count, total_amount, avg_amount, avg_velocity_24h, late_payment_count,
       avg_balance_ratio, fraud_rate, income, age, risk_score, CAST(NULL AS INTEGER) AS segment_id,
       'rf-2026.04.0' AS model_version, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS scored_at
FROM gold_rows
