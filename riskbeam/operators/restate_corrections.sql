-- uses: silver_rows
WITH landed AS (
  SELECT file_id, arrived_at
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, file_id) AS delivery FROM feed_files) f
  WHERE delivery = 1
), last_copies AS (
  SELECT transaction_id, CASE WHEN amount < 0 THEN 0e0 ELSE amount END AS amount
  FROM (
    SELECT t.transaction_id, t.amount,
           row_number() OVER (PARTITION BY t.transaction_id ORDER BY l.arrived_at DESC, l.file_id DESC, t.line_no DESC) AS pick
    FROM txn_feed t JOIN landed l ON t.file_id = l.file_id
    WHERE t.transaction_id IS NOT NULL AND t.amount IS NOT NULL AND NOT isnan(t.amount)
  ) c
  WHERE pick = 1
)
SELECT s.customer_id,
       count(*) FILTER (WHERE c.amount <> s.amount) AS corrected_transactions,
       CAST(sum(CAST(s.amount AS DECIMAL(18, 2))) AS DOUBLE) AS first_seen_total,
       CAST(sum(CAST(coalesce(c.amount, s.amount) AS DECIMAL(18, 2))) AS DOUBLE) AS restated_total
FROM silver_rows s LEFT JOIN last_copies c ON s.transaction_id = c.transaction_id
GROUP BY s.customer_id
HAVING count(*) FILTER (WHERE c.amount <> s.amount) > 0
