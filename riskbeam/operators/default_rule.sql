SELECT file_id, line_no, transaction_id,
       CAST(coalesce(CASE WHEN isnan(balance_ratio) THEN NULL ELSE balance_ratio END > 0.66e0 AND late_payments >= 2, false)
            OR coalesce(CASE WHEN isnan(income) THEN NULL ELSE income END
                        < (SELECT quantile_cont(income, 0.15) FROM txn_feed WHERE NOT isnan(income))
                        AND late_payments >= 3, false) AS BIGINT) AS default_rule
FROM txn_feed
