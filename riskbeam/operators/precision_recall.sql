-- uses: effective_rows
SELECT model_version, rows, tp, fp, fn,
       round_even(coalesce(tp / nullif(tp + fp, 0), 0e0), 4) AS precision,
       round_even(coalesce(tp / nullif(tp + fn, 0), 0e0), 4) AS recall
FROM (
  SELECT model_version, count(*) AS rows,
         count(*) FILTER (WHERE default_probability >= 0.5e0 AND observed_default = 1) AS tp,
         count(*) FILTER (WHERE default_probability >= 0.5e0 AND observed_default = 0) AS fp,
         count(*) FILTER (WHERE default_probability < 0.5e0 AND observed_default = 1) AS fn
  FROM effective_rows
  WHERE default_probability IS NOT NULL AND observed_default IS NOT NULL
  GROUP BY model_version
) c
