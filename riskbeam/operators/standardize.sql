-- uses: feature_matrix
WITH moments AS (
  SELECT list_value(avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4]), avg(features[5]),
                    avg(features[6]), avg(features[7]), avg(features[8]), avg(features[9])) AS m,
         list_value(stddev_pop(features[1]), stddev_pop(features[2]), stddev_pop(features[3]), stddev_pop(features[4]),
                    stddev_pop(features[5]), stddev_pop(features[6]), stddev_pop(features[7]), stddev_pop(features[8]),
                    stddev_pop(features[9])) AS s
  FROM feature_matrix
)
SELECT customer_id,
       list_transform(range(1, 10), lambda i: (features[i] - m[i]) / CASE WHEN s[i] = 0 OR s[i] IS NULL THEN 1e0 ELSE s[i] END)
           AS scaled
FROM feature_matrix, moments
