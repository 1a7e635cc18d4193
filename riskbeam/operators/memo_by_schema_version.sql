SELECT f.source_system, f.schema_version, count(*) AS lines, count(t.memo) AS memo_lines,
       avg(length(t.memo)) AS avg_chars, max(length(t.memo)) AS max_chars
FROM txn_feed t LEFT JOIN feed_files f ON t.file_id = f.file_id
GROUP BY f.source_system, f.schema_version
