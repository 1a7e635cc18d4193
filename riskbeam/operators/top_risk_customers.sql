-- uses: gold_rows
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, customer_id) AS INTEGER) AS rank,
       customer_id, risk_score, transaction_count, total_amount
FROM gold_rows
WHERE risk_score IS NOT NULL
ORDER BY risk_score DESC, customer_id
LIMIT 20
