WITH received AS (
  SELECT file_id, count(*) AS received_rows, count(DISTINCT line_no) AS distinct_lines
  FROM txn_feed GROUP BY file_id
)
SELECT coalesce(f.file_id, r.file_id) AS file_id, f.source_system, f.file_name, f.declared_rows,
       coalesce(r.received_rows, 0) AS received_rows, coalesce(r.distinct_lines, 0) AS distinct_lines,
       CASE WHEN f.file_id IS NULL THEN 'unknown_file'
            WHEN coalesce(r.received_rows, 0) = 0 THEN 'missing'
            WHEN f.declared_rows IS NULL THEN 'undeclared'
            WHEN r.distinct_lines = f.declared_rows AND r.received_rows = r.distinct_lines THEN 'match'
            WHEN r.distinct_lines = f.declared_rows THEN 'repeated_lines'
            ELSE 'mismatch' END AS status
FROM feed_files f FULL JOIN received r ON r.file_id = f.file_id
