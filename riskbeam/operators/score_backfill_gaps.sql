-- uses: gold_rows
WITH released AS (
  SELECT * FROM score_log WHERE model_version NOT LIKE '%-rc'
), last_scores AS (
  SELECT customer_id, model_version, scored_at,
         row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, model_version DESC) AS pick
  FROM released
)
SELECT g.customer_id, g.transaction_count, g.risk_score, l.model_version AS last_version, l.scored_at AS last_scored_at
FROM gold_rows g LEFT JOIN last_scores l ON g.customer_id = l.customer_id AND l.pick = 1
WHERE NOT EXISTS (
  SELECT 1 FROM released r
  WHERE r.customer_id = g.customer_id
    AND r.model_version = (SELECT model_version FROM released ORDER BY scored_at DESC, model_version DESC LIMIT 1))
