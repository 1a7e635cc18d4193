SELECT file_id, line_no, transaction_id,
       CAST(coalesce(CASE WHEN isnan(amount) THEN NULL ELSE amount END
                     > (SELECT quantile_cont(amount, 0.97) FROM txn_feed WHERE NOT isnan(amount))
                     AND velocity_24h >= 10, false) AS BIGINT) AS fraud_rule
FROM txn_feed
