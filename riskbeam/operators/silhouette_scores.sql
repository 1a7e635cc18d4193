-- uses: segment_assign
-- Exact Euclidean silhouette value of every customer under the stored model.
WITH pts AS (
  SELECT p.customer_id AS id, a.segment_id AS seg, list(p.z ORDER BY p.feature_position) AS z
  FROM (SELECT DISTINCT customer_id, feature_position, z FROM stored_points) p
  JOIN segment_assign a ON a.customer_id = p.customer_id
  GROUP BY p.customer_id, a.segment_id
), pair_sums AS (
  SELECT a.id, a.seg, b.seg AS other, sum(sqrt(list_sum(list_transform(range(1, 10), lambda i: (a.z[i] - b.z[i]) * (a.z[i] - b.z[i]))))) AS total,
         count(*) AS n
  FROM pts a JOIN pts b ON a.id <> b.id
  GROUP BY a.id, a.seg, b.seg
), per_point AS (
  SELECT id, seg,
         max(CASE WHEN other = seg THEN total / n END) AS a,
         min(CASE WHEN other <> seg THEN total / n END) AS b
  FROM pair_sums GROUP BY id, seg
)
SELECT id, seg,
       CASE WHEN a IS NULL OR b IS NULL THEN 0e0 WHEN a = 0 AND b = 0 THEN 0e0
            ELSE (b - a) / greatest(a, b) END AS s
FROM per_point
