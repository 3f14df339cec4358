WITH v AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV ORDER BY LAST_UPDATE_TS DESC) AS rn FROM previous_application),
l AS (SELECT SK_ID_PREV, CAST(DATE_TRUNC('month', APPLICATION_TS) AS DATE) AS cohort FROM v
      WHERE rn = 1 AND NAME_CONTRACT_STATUS = 'Approved' AND APPLICATION_TS IS NOT NULL AND SK_ID_PREV IN (SELECT SK_ID_PREV FROM installments_payments)),
d AS (SELECT SK_ID_PREV, DATE '2026-01-01' + CAST(DAYS_INSTALMENT + 30 AS INTEGER) AS late_day FROM installments_payments
      WHERE DAYS_ENTRY_PAYMENT IS NULL OR DAYS_ENTRY_PAYMENT >= DAYS_INSTALMENT + 30),
m AS (SELECT cohort, COUNT(*) AS loans, UNNEST(GENERATE_SERIES(CAST(cohort AS TIMESTAMP), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS month FROM l GROUP BY 1)
SELECT m.cohort, CAST(DATE_DIFF('month', m.cohort, CAST(month AS DATE)) AS INTEGER) AS months_on_book, loans,
       COUNT(DISTINCT d.SK_ID_PREV) AS late_loans, COUNT(DISTINCT d.SK_ID_PREV) / loans AS late_share
FROM m JOIN l ON l.cohort = m.cohort LEFT JOIN d ON d.SK_ID_PREV = l.SK_ID_PREV AND late_day < month + INTERVAL 1 MONTH
GROUP BY m.cohort, month, loans
