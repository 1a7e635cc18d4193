-- uses: gold_rows
SELECT customer_id, transaction_count, total_amount, avg_amount, avg_velocity_24h, late_payment_count,
       avg_balance_ratio, fraud_rate, default_label, income, age, risk_score
FROM gold_rows
