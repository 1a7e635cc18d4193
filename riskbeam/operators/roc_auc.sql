-- uses: effective_rows
WITH points AS (
  SELECT model_version, default_probability AS p,
         count(*) FILTER (WHERE observed_default = 1) AS pos,
         count(*) FILTER (WHERE observed_default = 0) AS neg
  FROM effective_rows
  WHERE default_probability IS NOT NULL AND observed_default IS NOT NULL
  GROUP BY model_version, default_probability
), ranked AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY p
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM points
)
SELECT model_version, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN round_even(sum(pos * (below + 0.5e0 * neg)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)), 4) END AS auc_roc
FROM ranked
GROUP BY model_version
