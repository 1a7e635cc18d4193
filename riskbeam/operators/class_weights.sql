-- uses: gold_rows
WITH c AS (
  SELECT CAST(default_label AS INTEGER) AS label, count(*) AS n_c FROM gold_rows
  WHERE default_label IS NOT NULL GROUP BY 1
), t AS (
  SELECT sum(n_c) AS n, CAST(ceil(sum(n_c) / 4) AS BIGINT) AS test FROM c
), b AS (
  SELECT label, n_c, (n_c * test) // n AS base, (n_c * test) % n AS rem, test FROM c, t
), r AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS rk, test - sum(base) OVER () AS extra FROM b
), q AS (
  SELECT label, CAST(n_c - (base + CASE WHEN rk <= extra THEN 1 ELSE 0 END) AS BIGINT) AS train_rows FROM r
)
SELECT label, train_rows, sum(train_rows) OVER () / (count(*) OVER () * train_rows) AS weight
FROM q WHERE train_rows > 0
