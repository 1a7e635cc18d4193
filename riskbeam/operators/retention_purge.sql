-- uses: gold_rows
WITH expired AS (
  SELECT DISTINCT transaction_id FROM parsed_feed
  WHERE event_time < TIMESTAMPTZ '2026-02-01 00:00:00+00' AND transaction_id IS NOT NULL
), kept AS (
  SELECT * FROM parsed_feed
  WHERE coalesce(event_time >= TIMESTAMPTZ '2026-02-01 00:00:00+00', TRUE)
    AND (transaction_id IS NULL OR transaction_id NOT IN (SELECT transaction_id FROM expired))
), kept_silver AS (
  SELECT customer_id, event_time
  FROM (SELECT k.*, row_number() OVER (PARTITION BY k.transaction_id ORDER BY f.arrived_at NULLS LAST, k.file_id, k.line_no) AS pick
        FROM kept k LEFT JOIN feed_files f ON k.file_id = f.file_id) s
  WHERE pick = 1 AND customer_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
)
SELECT 'bronze' AS layer, (SELECT count(*) FROM txn_feed) AS rows_before, count(*) AS rows_after, min(event_time) AS earliest_event FROM kept
UNION ALL
SELECT 'silver', (SELECT count(*) FROM silver_rows), count(*), min(event_time) FROM kept_silver
UNION ALL
SELECT 'gold', (SELECT count(*) FROM gold_rows), count(DISTINCT customer_id), min(event_time) FROM kept_silver
