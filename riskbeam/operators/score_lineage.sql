-- uses: silver_rows
SELECT s.customer_id, s.file_id, f.source_system, f.file_name, f.arrived_at, count(*) AS silver_rows,
       CAST(sum(CAST(s.amount AS DECIMAL(18, 2))) AS DOUBLE) AS amount
FROM silver_rows s LEFT JOIN feed_files f ON s.file_id = f.file_id
GROUP BY s.customer_id, s.file_id, f.source_system, f.file_name, f.arrived_at
