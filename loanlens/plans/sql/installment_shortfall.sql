WITH d AS (SELECT DISTINCT * FROM installments_payments),
i AS (
  SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, MAX(AMT_INSTALMENT) AS due, COALESCE(SUM(AMT_PAYMENT), 0) AS paid
  FROM d GROUP BY 1, 2
)
SELECT SK_ID_PREV, COUNT(*) AS instalments, COUNT(*) FILTER (WHERE paid < due) AS short_instalments,
       SUM(GREATEST(due - paid, 0)) AS total_shortfall
FROM i GROUP BY 1
