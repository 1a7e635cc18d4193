-- uses: effective_rows
SELECT customer_id, model_version, scored_at, risk_score,
       lag(model_version) OVER w AS previous_version,
       lag(risk_score) OVER w AS previous_score,
       risk_score - lag(risk_score) OVER w AS delta,
       CAST(row_number() OVER w AS INTEGER) AS position
FROM effective_rows
WINDOW w AS (PARTITION BY customer_id ORDER BY scored_at, model_version)
