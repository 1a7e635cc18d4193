-- Every feed line with its event time parsed to a UTC instant.
SELECT f0.* EXCLUDE (m),
       CASE WHEN m.y <> '' AND TRY_CAST(m.y AS INTEGER) >= 1
                 AND (m.h = '' OR (TRY_CAST(m.h AS INTEGER) < 24 AND TRY_CAST(m.mi AS INTEGER) < 60
                                   AND TRY_CAST(m.s AS INTEGER) < 60))
                 AND (m.off IN ('', 'Z')
                      OR (TRY_CAST(substr(m.off, 2, 2) AS INTEGER) < 18 AND TRY_CAST(substr(m.off, 5, 2) AS INTEGER) < 60)
                      OR (TRY_CAST(substr(m.off, 2, 2) AS INTEGER) = 18 AND TRY_CAST(substr(m.off, 5, 2) AS INTEGER) = 0))
            THEN (try_strptime(m.y || '-' || m.mo || '-' || m.d || ' '
                               || CASE WHEN m.h = '' THEN '00:00:00' ELSE m.h || ':' || m.mi || ':' || m.s END,
                               '%Y-%m-%d %H:%M:%S')
                  + to_microseconds(CASE WHEN m.fr = '' THEN 0
                                         ELSE TRY_CAST(rpad(substr(m.fr, 2, 6), 6, '0') AS BIGINT) END)
                  - to_minutes(CASE WHEN m.off IN ('', 'Z') THEN 0
                                    ELSE (CASE WHEN substr(m.off, 1, 1) = '-' THEN -1 ELSE 1 END)
                                         * (TRY_CAST(substr(m.off, 2, 2) AS INTEGER) * 60
                                            + TRY_CAST(substr(m.off, 5, 2) AS INTEGER)) END)
                 ) AT TIME ZONE 'UTC'
       END AS event_time
FROM (
  SELECT *, regexp_extract(trim(event_ts, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)),
           '^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$',
           ['y', 'mo', 'd', 'h', 'mi', 's', 'fr', 'off']) AS m
  FROM txn_feed
) f0
