-- uses: effective_rows
SELECT customer_id, model_version, risk_score, default_probability, segment_id, scored_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, model_version DESC) AS pick
  FROM effective_rows
  WHERE scored_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
) s
WHERE pick = 1
