-- uses: effective_rows
WITH scores AS (
  SELECT customer_id, model_version, default_probability AS p, observed_default
  FROM effective_rows WHERE default_probability IS NOT NULL AND NOT isnan(default_probability)
), levels AS (
  SELECT model_version, p, count(observed_default) AS n, coalesce(sum(observed_default), 0) AS y
  FROM scores GROUP BY model_version, p
), known AS (
  SELECT model_version, p, row_number() OVER w AS k, sum(n) OVER w AS n_upto, sum(y) OVER w AS y_upto, n, y
  FROM levels WHERE n > 0 WINDOW w AS (PARTITION BY model_version ORDER BY p)
), spans AS (
  -- A rising least-squares fit is, at each level, the largest over starts of the smallest mean over ends around it.
  SELECT a.model_version, a.k AS i, b.k AS j,
         min(CAST(b.y_upto - a.y_upto + a.y AS DOUBLE) / CAST(b.n_upto - a.n_upto + a.n AS DOUBLE))
           OVER (PARTITION BY a.model_version, a.k ORDER BY b.k DESC) AS least
  FROM known a JOIN known b ON a.model_version = b.model_version AND a.k <= b.k
), fitted AS (
  SELECT k.model_version, k.p, f.v
  FROM known k JOIN (SELECT model_version, j, max(least) AS v FROM spans GROUP BY model_version, j) f
    ON k.model_version = f.model_version AND k.k = f.j
), around AS (
  SELECT l.model_version, l.p, f.v,
         last_value(f.v IGNORE NULLS) OVER b AS v0, last_value(CASE WHEN f.v IS NOT NULL THEN l.p END IGNORE NULLS) OVER b AS p0,
         first_value(f.v IGNORE NULLS) OVER a AS v1, first_value(CASE WHEN f.v IS NOT NULL THEN l.p END IGNORE NULLS) OVER a AS p1
  FROM levels l LEFT JOIN fitted f ON l.model_version = f.model_version AND l.p = f.p
  WINDOW b AS (PARTITION BY l.model_version ORDER BY l.p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         a AS (PARTITION BY l.model_version ORDER BY l.p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT s.customer_id, s.model_version, s.p AS default_probability,
       CASE WHEN a.v IS NOT NULL THEN a.v
            WHEN a.v0 IS NULL THEN a.v1
            WHEN a.v1 IS NULL THEN a.v0
            ELSE a.v0 + (a.p - a.p0) / (a.p1 - a.p0) * (a.v1 - a.v0) END AS calibrated_probability
FROM scores s JOIN around a ON s.model_version = a.model_version AND s.p = a.p
