WITH labeled AS (SELECT * FROM loan_applications WHERE TARGET IS NOT NULL),
pairs AS (
  SELECT 'NAME_INCOME_TYPE' AS feature, COALESCE(NAME_INCOME_TYPE, '(missing)') AS category, TARGET FROM labeled
  UNION ALL SELECT 'REGION_NAME', COALESCE(REGION_NAME, '(missing)'), TARGET FROM labeled
  UNION ALL SELECT 'CODE_GENDER', COALESCE(CODE_GENDER, '(missing)'), TARGET FROM labeled
  UNION ALL SELECT 'ORGANIZATION_TYPE', COALESCE(ORGANIZATION_TYPE, '(missing)'), TARGET FROM labeled
), c AS (
  SELECT feature, category, COUNT(*) FILTER (WHERE TARGET = 0) AS goods, COUNT(*) FILTER (WHERE TARGET = 1) AS bads
  FROM pairs GROUP BY 1, 2
), t AS (
  SELECT COUNT(*) FILTER (WHERE TARGET = 0) AS g_all, COUNT(*) FILTER (WHERE TARGET = 1) AS b_all FROM labeled
)
SELECT feature, category, goods, bads,
       CASE WHEN goods > 0 AND bads > 0 THEN ln((goods / g_all) / (bads / b_all)) END AS woe,
       CASE WHEN goods > 0 AND bads > 0 THEN (goods / g_all - bads / b_all) * ln((goods / g_all) / (bads / b_all)) END AS iv_part
FROM c, t
