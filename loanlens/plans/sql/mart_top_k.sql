WITH bureau_agg AS (
  SELECT SK_ID_CURR, SUM(AMT_CREDIT_SUM_DEBT) / NULLIF(SUM(AMT_CREDIT_SUM), 0) AS metric
  FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
), inst_late_avg AS (
  SELECT SK_ID_CURR, AVG(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS metric
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
), prev_app_stats AS (
  SELECT SK_ID_CURR,
         AVG(AMT_APPLICATION - TRY_CAST(NULLIF(regexp_extract(AMT_CREDIT, '^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS metric
  FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
), cc_utilization_avg AS (
  SELECT SK_ID_CURR, AVG(AMT_DRAWINGS_CURRENT / NULLIF(CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE), 0)) AS metric
  FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
), all_marts AS (
  SELECT 'bureau_agg' AS mart, * FROM bureau_agg
  UNION ALL SELECT 'inst_late_avg', * FROM inst_late_avg
  UNION ALL SELECT 'prev_app_stats', * FROM prev_app_stats
  UNION ALL SELECT 'cc_utilization_avg', * FROM cc_utilization_avg
), ranked AS (
  SELECT mart, CAST(SK_ID_CURR AS BIGINT) AS SK_ID_CURR, metric,
         ROW_NUMBER() OVER (PARTITION BY mart ORDER BY metric DESC NULLS LAST, SK_ID_CURR) AS rnk
  FROM all_marts
)
SELECT mart, CAST(rnk AS INTEGER) AS rank, SK_ID_CURR, metric FROM ranked WHERE rnk <= 5
