SELECT (SELECT quantile_cont(amount, 0.97) FROM txn_feed WHERE NOT isnan(amount)) AS amount_q97,
       (SELECT quantile_cont(income, 0.15) FROM txn_feed WHERE NOT isnan(income)) AS income_q15
