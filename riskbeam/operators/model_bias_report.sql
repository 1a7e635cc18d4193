-- uses: silver_rows, effective_rows
WITH ages AS (
  SELECT customer_id, CAST(CAST(floor(median(age) / 10) * 10 AS BIGINT) AS VARCHAR) AS age_band
  FROM silver_rows GROUP BY customer_id
), countries AS (
  SELECT customer_id, c AS country,
         row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, c) AS pick
  FROM (SELECT customer_id, upper(regexp_replace(country, '^[\s\x{85}\x{A0}\p{Z}]+|[\s\x{85}\x{A0}\p{Z}]+$', '', 'g')) AS c FROM silver_rows) s
  WHERE c <> ''
  GROUP BY customer_id, c
), scores AS (
  SELECT e.model_version, e.default_probability >= 0.5 AS flagged, e.observed_default = 1 AS defaulted, a.age_band, c.country
  FROM effective_rows e
  LEFT JOIN ages a ON e.customer_id = a.customer_id
  LEFT JOIN countries c ON e.customer_id = c.customer_id AND c.pick = 1
  WHERE e.default_probability IS NOT NULL AND NOT isnan(e.default_probability) AND e.observed_default IS NOT NULL
), grouped AS (
  SELECT model_version, flagged, defaulted, 'age_band' AS attribute, age_band AS group_value FROM scores
  UNION ALL
  SELECT model_version, flagged, defaulted, 'country', country FROM scores
)
SELECT model_version, attribute, group_value, count(*) AS customers, avg(CAST(defaulted AS INT)) AS default_rate,
       avg(CAST(flagged AS INT)) AS flagged_rate, avg(CAST(flagged AS INT)) FILTER (WHERE defaulted) AS true_positive_rate,
       avg(CAST(flagged AS INT)) FILTER (WHERE NOT defaulted) AS false_positive_rate
FROM grouped
GROUP BY model_version, attribute, group_value
