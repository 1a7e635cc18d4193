-- uses: effective_rows
WITH banded AS (
  SELECT model_version, CAST(least(greatest(floor(risk_score / 10e0), 0), 9) AS INTEGER) AS bin
  FROM effective_rows WHERE model_version IN ('rf-2026.02.0', 'rf-2026.03.0')
), shares AS (
  SELECT b.bin,
         (SELECT count(*) FROM banded WHERE model_version = 'rf-2026.02.0' AND bin = b.bin)
           / nullif((SELECT count(*) FROM banded WHERE model_version = 'rf-2026.02.0'), 0) AS from_share,
         (SELECT count(*) FROM banded WHERE model_version = 'rf-2026.03.0' AND bin = b.bin)
           / nullif((SELECT count(*) FROM banded WHERE model_version = 'rf-2026.03.0'), 0) AS to_share
  FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(10)) b
)
SELECT bin, from_share, to_share,
       (CASE WHEN to_share = 0 THEN 0.0001e0 ELSE to_share END - CASE WHEN from_share = 0 THEN 0.0001e0 ELSE from_share END)
       * ln(CASE WHEN to_share = 0 THEN 0.0001e0 ELSE to_share END / CASE WHEN from_share = 0 THEN 0.0001e0 ELSE from_share END)
           AS contribution
FROM shares
