-- uses: effective_rows
SELECT * FROM (
  SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
         CASE WHEN o.customer_id IS NULL THEN 'insert'
              WHEN n.customer_id IS NULL THEN 'delete'
              WHEN o.risk_score IS DISTINCT FROM n.risk_score OR o.segment_id IS DISTINCT FROM n.segment_id
                   THEN 'update' END AS change,
         o.risk_score AS old_risk_score, n.risk_score AS new_risk_score,
         o.segment_id AS old_segment_id, n.segment_id AS new_segment_id
  FROM (SELECT * FROM effective_rows WHERE model_version = 'rf-2026.02.0') o
  FULL JOIN (SELECT * FROM effective_rows WHERE model_version = 'rf-2026.03.0') n
    ON n.customer_id = o.customer_id
) c
WHERE change IS NOT NULL
