-- uses: gold_rows
WITH layers AS (
  SELECT 'bronze' AS layer, count(*) AS rows, max(event_time) AS latest_event FROM parsed_feed
  UNION ALL
  SELECT 'silver', count(*), max(event_ts) FROM silver_rows
  UNION ALL
  SELECT 'gold', (SELECT count(*) FROM gold_rows), max(event_ts) FROM silver_rows WHERE customer_id IS NOT NULL
)
SELECT layer, rows, rows / nullif((SELECT count(*) FROM txn_feed), 0) AS retention, latest_event,
       (epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(latest_event)) / 60000000e0 AS freshness_minutes
FROM layers
