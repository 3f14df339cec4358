WITH agg AS (
  SELECT SK_ID_CURR, SUM(AMT_CREDIT_SUM_DEBT) / NULLIF(SUM(AMT_CREDIT_SUM), 0) AS bureau_debt_ratio
  FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY bureau_debt_ratio DESC NULLS LAST, SK_ID_CURR) AS BIGINT) AS position,
       SK_ID_CURR, bureau_debt_ratio
FROM agg
