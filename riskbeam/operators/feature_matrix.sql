-- uses: gold_rows
SELECT customer_id,
       [coalesce(CAST(transaction_count AS DOUBLE), 0e0), coalesce(total_amount, 0e0), coalesce(avg_amount, 0e0),
        coalesce(avg_velocity_24h, 0e0), coalesce(CAST(late_payment_count AS DOUBLE), 0e0),
        coalesce(avg_balance_ratio, 0e0), coalesce(fraud_rate, 0e0), coalesce(income, 0e0), coalesce(age, 0e0)]
           AS features,
       CAST(default_label AS INTEGER) AS label
FROM gold_rows
