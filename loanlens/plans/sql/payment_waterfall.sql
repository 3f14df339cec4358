WITH r AS (SELECT DISTINCT * FROM installments_payments),
d AS (SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, MAX(AMT_INSTALMENT) AS amount_due FROM r GROUP BY 1, 2),
c AS (SELECT *, SUM(CAST(ROUND(amount_due * 100) AS BIGINT)) OVER (PARTITION BY SK_ID_PREV ORDER BY NUM_INSTALMENT_NUMBER) AS due_so_far FROM d),
p AS (SELECT SK_ID_PREV, DAYS_ENTRY_PAYMENT AS d, SUM(CAST(ROUND(AMT_PAYMENT * 100) AS BIGINT)) AS cents FROM r
      WHERE AMT_PAYMENT IS NOT NULL AND DAYS_ENTRY_PAYMENT IS NOT NULL GROUP BY 1, 2),
q AS (SELECT SK_ID_PREV, d, SUM(cents) OVER (PARTITION BY SK_ID_PREV ORDER BY d) AS paid_so_far FROM p),
t AS (SELECT SK_ID_PREV, SUM(cents) AS paid FROM p GROUP BY 1),
s AS (SELECT c.SK_ID_PREV, c.NUM_INSTALMENT_NUMBER, MIN(d) AS settled_day
      FROM c JOIN q ON q.SK_ID_PREV = c.SK_ID_PREV AND paid_so_far >= due_so_far GROUP BY 1, 2)
SELECT c.SK_ID_PREV, c.NUM_INSTALMENT_NUMBER, amount_due,
       LEAST(GREATEST(COALESCE(paid, 0) - due_so_far + ROUND(amount_due * 100), 0), ROUND(amount_due * 100)) / 100.0 AS amount_covered, settled_day
FROM c LEFT JOIN t USING (SK_ID_PREV) LEFT JOIN s USING (SK_ID_PREV, NUM_INSTALMENT_NUMBER)
