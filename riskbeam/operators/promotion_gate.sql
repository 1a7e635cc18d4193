-- uses: precision_recall, roc_auc
WITH dates AS (
  SELECT model_version, CAST(timezone('UTC', min(scored_at)) AS DATE) AS d FROM score_log GROUP BY model_version
), applicable AS (
  SELECT d.model_version, t.metric, t.min_value,
         CASE t.metric WHEN 'auc_roc' THEN a.auc_roc WHEN 'precision' THEN pr.precision WHEN 'recall' THEN pr.recall END AS value,
         row_number() OVER (PARTITION BY d.model_version, t.metric ORDER BY t.effective_from DESC) AS pick
  FROM dates d
  JOIN approval_thresholds t ON t.model_family = 'classifier' AND t.effective_from <= d.d
  LEFT JOIN precision_recall pr ON pr.model_version = d.model_version
  LEFT JOIN roc_auc a ON a.model_version = d.model_version
)
SELECT model_version, metric, value, min_value, coalesce(value >= min_value, false) AS passed,
       bool_and(coalesce(value >= min_value, false)) OVER (PARTITION BY model_version) AS approved
FROM applicable
WHERE pick = 1
