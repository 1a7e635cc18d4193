-- uses: silver_rows
SELECT * EXCLUDE (file_id, arrived_at) FROM silver_rows
