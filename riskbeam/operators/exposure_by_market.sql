-- uses: silver_rows
WITH markets AS (
  SELECT *, upper(nullif(regexp_replace(country, '^[\s\x{85}\x{A0}\p{Z}]+|[\s\x{85}\x{A0}\p{Z}]+$', '', 'g'), '')) AS c,
         lower(nullif(regexp_replace(channel, '^[\s\x{85}\x{A0}\p{Z}]+|[\s\x{85}\x{A0}\p{Z}]+$', '', 'g'), '')) AS h
  FROM silver_rows
)
SELECT CASE grouping(c, h) WHEN 0 THEN 'country_channel' WHEN 1 THEN 'country' WHEN 2 THEN 'channel' ELSE 'total' END AS scope,
       c AS country, h AS channel, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount,
       avg(fraud_flag) AS fraud_rate, avg(default_label) AS default_rate
FROM markets
GROUP BY GROUPING SETS ((c, h), (c), (h), ())
HAVING count(*) > 0
