WITH a AS (
  SELECT SK_ID_CURR, SUM(AMT_CREDIT_SUM) AS c, SUM(AMT_CREDIT_SUM_DEBT) AS d,
         SUM(AMT_CREDIT_SUM_DEBT) / NULLIF(SUM(AMT_CREDIT_SUM), 0) AS r
  FROM bureau WHERE SK_ID_CURR IS NOT NULL AND DAYS_CREDIT < -365 GROUP BY 1
), b AS (
  SELECT SK_ID_CURR, SUM(AMT_CREDIT_SUM) AS c, SUM(AMT_CREDIT_SUM_DEBT) AS d,
         SUM(AMT_CREDIT_SUM_DEBT) / NULLIF(SUM(AMT_CREDIT_SUM), 0) AS r
  FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
), j AS (
  SELECT COALESCE(a.SK_ID_CURR, b.SK_ID_CURR) AS SK_ID_CURR, a.SK_ID_CURR IS NOT NULL AS in_a, b.SK_ID_CURR IS NOT NULL AS in_b,
         a.c AS ac, b.c AS bc, a.d AS ad, b.d AS bd, a.r AS ar, b.r AS br
  FROM a FULL OUTER JOIN b ON a.SK_ID_CURR = b.SK_ID_CURR
), k AS (
  SELECT *, CASE
    WHEN NOT in_a THEN 'added'
    WHEN NOT in_b THEN 'removed'
    WHEN (CASE WHEN ac IS NULL OR bc IS NULL THEN (ac IS NULL) <> (bc IS NULL) ELSE abs(ac - bc) > 1e-9 * greatest(abs(ac), abs(bc), 1.0) END)
      OR (CASE WHEN ad IS NULL OR bd IS NULL THEN (ad IS NULL) <> (bd IS NULL) ELSE abs(ad - bd) > 1e-9 * greatest(abs(ad), abs(bd), 1.0) END)
      OR (CASE WHEN ar IS NULL OR br IS NULL THEN (ar IS NULL) <> (br IS NULL) ELSE abs(ar - br) > 1e-9 * greatest(abs(ar), abs(br), 1.0) END)
      THEN 'changed' END AS change
  FROM j
)
SELECT SK_ID_CURR, change, ar AS old_ratio, br AS new_ratio FROM k WHERE change IS NOT NULL
