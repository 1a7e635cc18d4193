-- uses: effective_rows
SELECT customer_id, model_version, default_probability,
       CAST(default_probability >= 0.5e0 AS INTEGER) AS decision
FROM effective_rows
WHERE default_probability IS NOT NULL
