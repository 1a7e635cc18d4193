-- Effective publication per (customer, version): latest scored_at, then the
-- larger risk score, then the larger default probability.
SELECT customer_id, model_version, risk_score, default_probability, segment_id, scored_at, observed_default
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, model_version
                               ORDER BY scored_at DESC, risk_score DESC, default_probability DESC NULLS LAST) AS pick
  FROM score_log
) s
WHERE pick = 1
