-- uses: precision_recall, roc_auc
WITH metrics AS (
  SELECT coalesce(pr.model_version, a.model_version) AS model_version, pr.rows, a.auc_roc, pr.precision, pr.recall
  FROM precision_recall pr FULL JOIN roc_auc a ON a.model_version = pr.model_version
), champion AS (
  SELECT * FROM metrics WHERE model_version = 'rf-2026.03.0'
)
SELECT m.model_version, m.rows, m.auc_roc, m.precision, m.recall,
       round_even(m.auc_roc - c.auc_roc, 4) AS delta_auc,
       round_even(m.precision - c.precision, 4) AS delta_precision,
       round_even(m.recall - c.recall, 4) AS delta_recall
FROM metrics m LEFT JOIN champion c ON TRUE
