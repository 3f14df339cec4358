WITH a AS (SELECT SK_ID_CURR, TARGET, APPLICATION_TS AS t FROM loan_applications),
-- every application's latest version before t, whoever it belongs to
v AS (SELECT DISTINCT SK_ID_PREV, LAST_UPDATE_TS, SK_ID_CURR, NAME_CONTRACT_STATUS FROM previous_application),
n AS (SELECT *, LEAD(LAST_UPDATE_TS) OVER (PARTITION BY SK_ID_PREV ORDER BY LAST_UPDATE_TS) AS until FROM v),
p AS (SELECT a.SK_ID_CURR, COUNT(*) AS applications_known, COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS approved_known
      FROM a JOIN n ON n.SK_ID_CURR = a.SK_ID_CURR AND n.LAST_UPDATE_TS < t AND (until IS NULL OR until >= t) GROUP BY 1),
i AS (SELECT a.SK_ID_CURR, COUNT(*) AS payments_known, AVG(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS avg_days_late
      FROM a JOIN installments_payments x ON x.SK_ID_CURR = a.SK_ID_CURR AND RECEIVED_TS < t AND DAYS_ENTRY_PAYMENT IS NOT NULL GROUP BY 1),
b AS (SELECT a.SK_ID_CURR, COUNT(*) AS bureau_credits, SUM(AMT_CREDIT_SUM) AS bureau_credit_sum
      FROM a JOIN bureau x ON x.SK_ID_CURR = a.SK_ID_CURR AND DATE '2026-01-01' + DAYS_CREDIT < CAST(t AS DATE) GROUP BY 1)
SELECT a.SK_ID_CURR, TARGET, COALESCE(applications_known, 0) AS applications_known, COALESCE(approved_known, 0) AS approved_known,
       COALESCE(payments_known, 0) AS payments_known, avg_days_late, COALESCE(bureau_credits, 0) AS bureau_credits, bureau_credit_sum
FROM a LEFT JOIN p USING (SK_ID_CURR) LEFT JOIN i USING (SK_ID_CURR) LEFT JOIN b USING (SK_ID_CURR)
