WITH latest AS (SELECT SK_ID_PREV, SK_ID_CURR, NAME_CONTRACT_TYPE, AMT_APPLICATION, AMT_CREDIT, AMT_ANNUITY, NAME_CASH_LOAN_PURPOSE, WEEKDAY_APPR_PROCESS_START, NAME_CONTRACT_STATUS, DAYS_DECISION, CNT_PAYMENT, APPLICATION_TS, LAST_UPDATE_TS FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY SK_ID_PREV ORDER BY LAST_UPDATE_TS DESC) AS rn FROM previous_application) WHERE rn = 1),
loans AS (SELECT SK_ID_PREV, CAST(date_trunc('month', APPLICATION_TS) AS DATE) AS cohort FROM latest WHERE NAME_CONTRACT_STATUS = 'Approved'),
flags AS (SELECT SK_ID_PREV, COALESCE(BOOL_OR(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT >= 30), false) AS bad FROM installments_payments GROUP BY 1)
SELECT cohort, COUNT(*) AS loans, COUNT(*) FILTER (WHERE bad) AS bad_loans,
       CAST(COUNT(*) FILTER (WHERE bad) AS DOUBLE) / COUNT(*) AS bad_rate
FROM loans JOIN flags ON loans.SK_ID_PREV = flags.SK_ID_PREV GROUP BY 1
