WITH m AS (
  SELECT CAST(date_trunc('month', APPLICATION_TS) AS DATE) AS month, COUNT(*) AS row_count, SUM(AMT_APPLICATION) AS total
  FROM previous_application WHERE SK_ID_CURR IS NOT NULL AND APPLICATION_TS IS NOT NULL GROUP BY 1
)
SELECT month, row_count, total, total - LAG(total) OVER (ORDER BY month) AS change FROM m
