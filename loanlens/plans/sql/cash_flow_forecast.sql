WITH r AS (SELECT DISTINCT * FROM installments_payments),
i AS (SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER AS n, MAX(AMT_INSTALMENT) AS amount FROM r GROUP BY 1, 2),
l AS (SELECT SK_ID_PREV, MAX(n) AS last, ARG_MAX(amount, n) AS amount, SUM(amount) AS due FROM i GROUP BY 1),
p AS (SELECT SK_ID_PREV, SUM(AMT_PAYMENT) AS paid FROM r WHERE DAYS_ENTRY_PAYMENT IS NOT NULL GROUP BY 1),
a AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV ORDER BY LAST_UPDATE_TS DESC) AS rn FROM previous_application),
x AS (SELECT l.amount, CASE WHEN due = 0 THEN 1 ELSE LEAST(COALESCE(paid, 0), due) / due END AS share,
             UNNEST(GENERATE_SERIES(1, CAST(CNT_PAYMENT AS INTEGER) - last)) AS ahead
      FROM l JOIN a USING (SK_ID_PREV) LEFT JOIN p USING (SK_ID_PREV) WHERE rn = 1 AND NAME_CONTRACT_STATUS = 'Approved' AND CNT_PAYMENT IS NOT NULL)
SELECT CAST(DATE '2025-12-01' + INTERVAL 1 MONTH * ahead AS DATE) AS month, COUNT(*) AS loans, SUM(amount) AS contracted_amount, SUM(amount * share) AS expected_amount
FROM x GROUP BY 1
