SELECT CAST(row_number() OVER (ORDER BY f.arrived_at NULLS LAST, t.file_id, t.line_no) AS INTEGER) AS position, t.*
FROM txn_feed t LEFT JOIN feed_files f ON f.file_id = t.file_id
ORDER BY f.arrived_at NULLS LAST, t.file_id, t.line_no
LIMIT 5
