-- uses: effective_rows
SELECT customer_id, segment_id, risk_score, scored_at
FROM effective_rows
WHERE model_version = (SELECT arg_max(model_version, scored_at) FROM score_log)
  AND segment_id IN (0)
