-- uses: silver_rows, effective_rows
SELECT e.customer_id, e.model_version, e.scored_at, e.observed_default AS label,
       count(s.transaction_id) AS transaction_count,
       coalesce(CAST(sum(CAST(s.amount AS DECIMAL(18, 2))) AS DOUBLE), 0e0) AS total_amount,
       coalesce(CAST(sum(CAST(s.amount AS DECIMAL(18, 2))) AS DOUBLE) / nullif(count(s.amount), 0), 0e0) AS avg_amount,
       coalesce(CAST(sum(s.velocity_24h) AS DOUBLE) / nullif(count(s.velocity_24h), 0), 0e0) AS avg_velocity_24h,
       CAST(coalesce(sum(s.late_payments), 0) AS BIGINT) AS late_payment_count,
       coalesce(CAST(sum(CAST(s.balance_ratio AS DECIMAL(18, 4))) AS DOUBLE) / nullif(count(s.balance_ratio), 0), 0e0)
           AS avg_balance_ratio,
       coalesce(CAST(sum(s.fraud_flag) AS DOUBLE) / nullif(count(s.fraud_flag), 0), 0e0) AS fraud_rate,
       coalesce(CAST(median(s.income) AS DOUBLE), 0e0) AS income,
       coalesce(CAST(median(s.age) AS DOUBLE), 0e0) AS age
FROM effective_rows e
LEFT JOIN silver_rows s ON s.customer_id = e.customer_id AND s.arrived_at <= e.scored_at
WHERE e.observed_default IS NOT NULL
GROUP BY e.customer_id, e.model_version, e.scored_at, e.observed_default
