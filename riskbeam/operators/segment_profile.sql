-- uses: segment_assign
SELECT a.segment_id, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share,
       avg(g.risk_score) AS avg_risk_score, avg(g.total_amount) AS avg_total_amount,
       avg(g.avg_velocity_24h) AS avg_velocity_24h, avg(g.late_payment_count) AS avg_late_payment_count,
       avg(g.avg_balance_ratio) AS avg_balance_ratio, avg(g.default_label) AS default_rate
FROM gold_rows g JOIN segment_assign a ON a.customer_id = g.customer_id
GROUP BY a.segment_id
