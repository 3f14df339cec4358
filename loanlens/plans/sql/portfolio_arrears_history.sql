WITH r AS (SELECT DISTINCT * FROM installments_payments),
i AS (SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, MAX(AMT_INSTALMENT) AS due, DATE '2026-01-01' + CAST(MIN(DAYS_INSTALMENT) AS INTEGER) AS due_day FROM r GROUP BY 1, 2),
m AS (SELECT LAST_DAY(CAST(x AS DATE)) AS month_end
      FROM (SELECT UNNEST(GENERATE_SERIES((SELECT DATE_TRUNC('month', MIN(due_day)) FROM i), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS x)),
p AS (SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, DATE '2026-01-01' + CAST(DAYS_ENTRY_PAYMENT AS INTEGER) AS paid_day, AMT_PAYMENT AS paid FROM r
      WHERE AMT_PAYMENT IS NOT NULL AND DAYS_ENTRY_PAYMENT IS NOT NULL),
o AS (SELECT month_end, i.SK_ID_PREV, i.NUM_INSTALMENT_NUMBER, month_end - due_day AS days, ROUND(due - COALESCE(SUM(paid), 0), 2) AS open
      FROM m JOIN i ON due_day < month_end
      LEFT JOIN p ON p.SK_ID_PREV = i.SK_ID_PREV AND p.NUM_INSTALMENT_NUMBER = i.NUM_INSTALMENT_NUMBER AND paid_day <= month_end
      GROUP BY 1, 2, 3, due_day, due)
SELECT month_end, CASE WHEN days < 30 THEN '1-29' WHEN days < 60 THEN '30-59' WHEN days < 90 THEN '60-89' ELSE '90+' END AS bucket,
       COUNT(DISTINCT SK_ID_PREV) AS loans, COUNT(*) AS instalments, SUM(open) AS open_amount
FROM o WHERE open > 0 GROUP BY 1, 2
