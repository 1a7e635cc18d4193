-- uses: effective_rows
WITH released AS (
  SELECT * FROM effective_rows WHERE model_version NOT LIKE '%-rc'
), moves AS (
  SELECT *, lag(segment_id) OVER w AS previous, row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, model_version DESC) AS back
  FROM released WHERE segment_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY scored_at, model_version)
)
SELECT c.customer_id, count(m.segment_id) AS versions, count(*) FILTER (WHERE m.segment_id = m.previous) AS kept,
       count(DISTINCT m.segment_id) AS segments, max(m.segment_id) FILTER (WHERE m.back = 1) AS current_segment
FROM (SELECT DISTINCT customer_id FROM released) c LEFT JOIN moves m ON c.customer_id = m.customer_id
GROUP BY c.customer_id
