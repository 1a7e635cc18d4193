-- uses: gold_rows
WITH counts AS (
  SELECT 'transaction' AS level, 'fraud_flag' AS label, count(*) AS total,
         count(*) FILTER (WHERE fraud_flag = 1) AS positives, count(*) FILTER (WHERE fraud_flag IS NULL) AS unknown
  FROM silver_rows
  UNION ALL
  SELECT 'transaction', 'default_label', count(*),
         count(*) FILTER (WHERE default_label = 1), count(*) FILTER (WHERE default_label IS NULL)
  FROM silver_rows
  UNION ALL
  SELECT 'customer', 'fraud_flag', count(*),
         count(*) FILTER (WHERE fraud_rate > 0), count(*) FILTER (WHERE fraud_rate IS NULL)
  FROM gold_rows
  UNION ALL
  SELECT 'customer', 'default_label', count(*),
         count(*) FILTER (WHERE default_label = 1), count(*) FILTER (WHERE default_label IS NULL)
  FROM gold_rows
)
SELECT level, label, total, positives, unknown, positives / nullif(total - unknown, 0) AS rate
FROM counts
