-- uses: effective_rows
SELECT from_segment, to_segment, customers, customers / sum(customers) OVER () AS share
FROM (
  SELECT o.segment_id AS from_segment, n.segment_id AS to_segment, count(*) AS customers
  FROM effective_rows o
  JOIN effective_rows n ON n.customer_id = o.customer_id
  WHERE o.model_version = 'rf-2026.02.0' AND n.model_version = 'rf-2026.03.0'
  GROUP BY o.segment_id, n.segment_id
) t
