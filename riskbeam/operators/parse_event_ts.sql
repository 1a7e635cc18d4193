-- uses: parsed_feed
SELECT file_id, line_no, event_ts, event_time FROM parsed_feed
