-- uses: parsed_feed
-- Feed lines with their delivery rank: file arrival, file id, line number;
-- lines of files missing from the manifest come last.
SELECT t.*, f.arrived_at,
       row_number() OVER (PARTITION BY t.transaction_id
                          ORDER BY f.arrived_at NULLS LAST, t.file_id, t.line_no) AS first_rank
FROM parsed_feed t LEFT JOIN feed_files f ON t.file_id = f.file_id
