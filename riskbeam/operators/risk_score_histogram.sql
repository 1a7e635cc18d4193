-- uses: effective_rows
SELECT model_version, CAST(least(greatest(floor(risk_score / 10e0), 0), 9) AS INTEGER) AS band,
       count(*) AS customers, avg(default_probability) AS mean_probability,
       count(observed_default) AS observed, avg(observed_default) AS default_rate
FROM effective_rows
GROUP BY ALL
