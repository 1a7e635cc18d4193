-- uses: arrival_feed
SELECT file_id, line_no, transaction_id, customer_id,
       CASE WHEN first_rank > 1 THEN 'duplicate'
            WHEN customer_id IS NULL THEN 'missing_customer'
            ELSE 'missing_amount' END AS reason
FROM arrival_feed
WHERE first_rank > 1 OR customer_id IS NULL OR amount IS NULL OR isnan(amount)
