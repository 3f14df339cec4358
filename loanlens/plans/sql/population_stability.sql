WITH bands AS (
  SELECT CAST(300 + 50 * i AS VARCHAR) AS band FROM range(11) t(i) UNION ALL SELECT 'missing'
), a AS (
  SELECT CASE WHEN CREDIT_SCORE IS NULL THEN 'missing'
              ELSE CAST(CAST(LEAST(FLOOR((CREDIT_SCORE - 300) / 50), 10) * 50 + 300 AS INTEGER) AS VARCHAR) END AS band,
         year(APPLICATION_TS) AS y
  FROM loan_applications WHERE year(APPLICATION_TS) IN (2023, 2024)
), c AS (
  SELECT bands.band, COUNT(a.y) FILTER (WHERE a.y = 2023) AS base_n, COUNT(a.y) FILTER (WHERE a.y = 2024) AS cmp_n
  FROM bands LEFT JOIN a ON a.band = bands.band GROUP BY 1
), s AS (
  SELECT band, COALESCE(base_n / NULLIF(SUM(base_n) OVER (), 0), 0.0) AS base_share,
         COALESCE(cmp_n / NULLIF(SUM(cmp_n) OVER (), 0), 0.0) AS compare_share FROM c
)
SELECT band, base_share, compare_share,
       CASE WHEN base_share > 0 AND compare_share > 0 THEN (compare_share - base_share) * ln(compare_share / base_share) END AS psi_part
FROM s
