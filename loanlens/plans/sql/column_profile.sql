SELECT 'loan_applications' AS table_name, 'SK_ID_CURR' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) AS null_count, COUNT(DISTINCT SK_ID_CURR) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'TARGET' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE TARGET IS NULL) AS null_count, COUNT(DISTINCT TARGET) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) AS null_count, COUNT(DISTINCT NAME_CONTRACT_TYPE) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'CODE_GENDER' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE CODE_GENDER IS NULL) AS null_count, COUNT(DISTINCT CODE_GENDER) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL)) AS null_count, COUNT(DISTINCT AMT_INCOME_TOTAL) FILTER (WHERE NOT isnan(AMT_INCOME_TOTAL)) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'AMT_CREDIT' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE AMT_CREDIT IS NULL OR isnan(AMT_CREDIT)) AS null_count, COUNT(DISTINCT AMT_CREDIT) FILTER (WHERE NOT isnan(AMT_CREDIT)) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'AMT_ANNUITY' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY)) AS null_count, COUNT(DISTINCT AMT_ANNUITY) FILTER (WHERE NOT isnan(AMT_ANNUITY)) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'NAME_INCOME_TYPE' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL) AS null_count, COUNT(DISTINCT NAME_INCOME_TYPE) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'REGION_NAME' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE REGION_NAME IS NULL) AS null_count, COUNT(DISTINCT REGION_NAME) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'CREDIT_SCORE' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE CREDIT_SCORE IS NULL OR isnan(CREDIT_SCORE)) AS null_count, COUNT(DISTINCT CREDIT_SCORE) FILTER (WHERE NOT isnan(CREDIT_SCORE)) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'DAYS_BIRTH' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE DAYS_BIRTH IS NULL) AS null_count, COUNT(DISTINCT DAYS_BIRTH) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'DAYS_EMPLOYED' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) AS null_count, COUNT(DISTINCT DAYS_EMPLOYED) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'ORGANIZATION_TYPE' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL) AS null_count, COUNT(DISTINCT ORGANIZATION_TYPE) AS distinct_count FROM loan_applications
UNION ALL SELECT 'loan_applications' AS table_name, 'APPLICATION_TS' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE APPLICATION_TS IS NULL) AS null_count, COUNT(DISTINCT APPLICATION_TS) AS distinct_count FROM loan_applications
UNION ALL SELECT 'previous_application' AS table_name, 'SK_ID_PREV' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE SK_ID_PREV IS NULL) AS null_count, COUNT(DISTINCT SK_ID_PREV) AS distinct_count FROM previous_application
UNION ALL SELECT 'previous_application' AS table_name, 'SK_ID_CURR' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) AS null_count, COUNT(DISTINCT SK_ID_CURR) AS distinct_count FROM previous_application
UNION ALL SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) AS null_count, COUNT(DISTINCT NAME_CONTRACT_TYPE) AS distinct_count FROM previous_application
UNION ALL SELECT 'previous_application' AS table_name, 'AMT_APPLICATION' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE AMT_APPLICATION IS NULL OR isnan(AMT_APPLICATION)) AS null_count, COUNT(DISTINCT AMT_APPLICATION) FILTER (WHERE NOT isnan(AMT_APPLICATION)) AS distinct_count FROM previous_application
UNION ALL SELECT 'previous_application' AS table_name, 'AMT_CREDIT' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE AMT_CREDIT IS NULL) AS null_count, COUNT(DISTINCT AMT_CREDIT) AS distinct_count FROM previous_application
UNION ALL SELECT 'previous_application' AS table_name, 'AMT_ANNUITY' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY)) AS null_count, COUNT(DISTINCT AMT_ANNUITY) FILTER (WHERE NOT isnan(AMT_ANNUITY)) AS distinct_count FROM previous_application
UNION ALL SELECT 'previous_application' AS table_name, 'NAME_CASH_LOAN_PURPOSE' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE NAME_CASH_LOAN_PURPOSE IS NULL) AS null_count, COUNT(DISTINCT NAME_CASH_LOAN_PURPOSE) AS distinct_count FROM previous_application
UNION ALL SELECT 'previous_application' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) AS null_count, COUNT(DISTINCT WEEKDAY_APPR_PROCESS_START) AS distinct_count FROM previous_application
UNION ALL SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) AS null_count, COUNT(DISTINCT NAME_CONTRACT_STATUS) AS distinct_count FROM previous_application
UNION ALL SELECT 'previous_application' AS table_name, 'DAYS_DECISION' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE DAYS_DECISION IS NULL) AS null_count, COUNT(DISTINCT DAYS_DECISION) AS distinct_count FROM previous_application
UNION ALL SELECT 'previous_application' AS table_name, 'CNT_PAYMENT' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE CNT_PAYMENT IS NULL OR isnan(CNT_PAYMENT)) AS null_count, COUNT(DISTINCT CNT_PAYMENT) FILTER (WHERE NOT isnan(CNT_PAYMENT)) AS distinct_count FROM previous_application
UNION ALL SELECT 'previous_application' AS table_name, 'APPLICATION_TS' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE APPLICATION_TS IS NULL) AS null_count, COUNT(DISTINCT APPLICATION_TS) AS distinct_count FROM previous_application
UNION ALL SELECT 'previous_application' AS table_name, 'LAST_UPDATE_TS' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE LAST_UPDATE_TS IS NULL) AS null_count, COUNT(DISTINCT LAST_UPDATE_TS) AS distinct_count FROM previous_application
UNION ALL SELECT 'bureau' AS table_name, 'SK_ID_BUREAU' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE SK_ID_BUREAU IS NULL) AS null_count, COUNT(DISTINCT SK_ID_BUREAU) AS distinct_count FROM bureau
UNION ALL SELECT 'bureau' AS table_name, 'SK_ID_CURR' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) AS null_count, COUNT(DISTINCT SK_ID_CURR) AS distinct_count FROM bureau
UNION ALL SELECT 'bureau' AS table_name, 'CREDIT_ACTIVE' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE CREDIT_ACTIVE IS NULL) AS null_count, COUNT(DISTINCT CREDIT_ACTIVE) AS distinct_count FROM bureau
UNION ALL SELECT 'bureau' AS table_name, 'CREDIT_CURRENCY' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE CREDIT_CURRENCY IS NULL) AS null_count, COUNT(DISTINCT CREDIT_CURRENCY) AS distinct_count FROM bureau
UNION ALL SELECT 'bureau' AS table_name, 'DAYS_CREDIT' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE DAYS_CREDIT IS NULL) AS null_count, COUNT(DISTINCT DAYS_CREDIT) AS distinct_count FROM bureau
UNION ALL SELECT 'bureau' AS table_name, 'CREDIT_TYPE' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE CREDIT_TYPE IS NULL) AS null_count, COUNT(DISTINCT CREDIT_TYPE) AS distinct_count FROM bureau
UNION ALL SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE AMT_CREDIT_SUM IS NULL OR isnan(AMT_CREDIT_SUM)) AS null_count, COUNT(DISTINCT AMT_CREDIT_SUM) FILTER (WHERE NOT isnan(AMT_CREDIT_SUM)) AS distinct_count FROM bureau
UNION ALL SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_DEBT' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE AMT_CREDIT_SUM_DEBT IS NULL OR isnan(AMT_CREDIT_SUM_DEBT)) AS null_count, COUNT(DISTINCT AMT_CREDIT_SUM_DEBT) FILTER (WHERE NOT isnan(AMT_CREDIT_SUM_DEBT)) AS distinct_count FROM bureau
UNION ALL SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_OVERDUE' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE AMT_CREDIT_SUM_OVERDUE IS NULL OR isnan(AMT_CREDIT_SUM_OVERDUE)) AS null_count, COUNT(DISTINCT AMT_CREDIT_SUM_OVERDUE) FILTER (WHERE NOT isnan(AMT_CREDIT_SUM_OVERDUE)) AS distinct_count FROM bureau
UNION ALL SELECT 'bureau_balance' AS table_name, 'SK_ID_BUREAU' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE SK_ID_BUREAU IS NULL) AS null_count, COUNT(DISTINCT SK_ID_BUREAU) AS distinct_count FROM bureau_balance
UNION ALL SELECT 'bureau_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE MONTHS_BALANCE IS NULL) AS null_count, COUNT(DISTINCT MONTHS_BALANCE) AS distinct_count FROM bureau_balance
UNION ALL SELECT 'bureau_balance' AS table_name, 'STATUS' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE STATUS IS NULL) AS null_count, COUNT(DISTINCT STATUS) AS distinct_count FROM bureau_balance
UNION ALL SELECT 'installments_payments' AS table_name, 'SK_ID_PREV' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE SK_ID_PREV IS NULL) AS null_count, COUNT(DISTINCT SK_ID_PREV) AS distinct_count FROM installments_payments
UNION ALL SELECT 'installments_payments' AS table_name, 'SK_ID_CURR' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) AS null_count, COUNT(DISTINCT SK_ID_CURR) AS distinct_count FROM installments_payments
UNION ALL SELECT 'installments_payments' AS table_name, 'NUM_INSTALMENT_VERSION' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE NUM_INSTALMENT_VERSION IS NULL OR isnan(NUM_INSTALMENT_VERSION)) AS null_count, COUNT(DISTINCT NUM_INSTALMENT_VERSION) FILTER (WHERE NOT isnan(NUM_INSTALMENT_VERSION)) AS distinct_count FROM installments_payments
UNION ALL SELECT 'installments_payments' AS table_name, 'NUM_INSTALMENT_NUMBER' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE NUM_INSTALMENT_NUMBER IS NULL) AS null_count, COUNT(DISTINCT NUM_INSTALMENT_NUMBER) AS distinct_count FROM installments_payments
UNION ALL SELECT 'installments_payments' AS table_name, 'DAYS_INSTALMENT' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE DAYS_INSTALMENT IS NULL OR isnan(DAYS_INSTALMENT)) AS null_count, COUNT(DISTINCT DAYS_INSTALMENT) FILTER (WHERE NOT isnan(DAYS_INSTALMENT)) AS distinct_count FROM installments_payments
UNION ALL SELECT 'installments_payments' AS table_name, 'DAYS_ENTRY_PAYMENT' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE DAYS_ENTRY_PAYMENT IS NULL OR isnan(DAYS_ENTRY_PAYMENT)) AS null_count, COUNT(DISTINCT DAYS_ENTRY_PAYMENT) FILTER (WHERE NOT isnan(DAYS_ENTRY_PAYMENT)) AS distinct_count FROM installments_payments
UNION ALL SELECT 'installments_payments' AS table_name, 'AMT_INSTALMENT' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE AMT_INSTALMENT IS NULL OR isnan(AMT_INSTALMENT)) AS null_count, COUNT(DISTINCT AMT_INSTALMENT) FILTER (WHERE NOT isnan(AMT_INSTALMENT)) AS distinct_count FROM installments_payments
UNION ALL SELECT 'installments_payments' AS table_name, 'AMT_PAYMENT' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE AMT_PAYMENT IS NULL OR isnan(AMT_PAYMENT)) AS null_count, COUNT(DISTINCT AMT_PAYMENT) FILTER (WHERE NOT isnan(AMT_PAYMENT)) AS distinct_count FROM installments_payments
UNION ALL SELECT 'installments_payments' AS table_name, 'PAYMENT_TS' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE PAYMENT_TS IS NULL) AS null_count, COUNT(DISTINCT PAYMENT_TS) AS distinct_count FROM installments_payments
UNION ALL SELECT 'installments_payments' AS table_name, 'RECEIVED_TS' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE RECEIVED_TS IS NULL) AS null_count, COUNT(DISTINCT RECEIVED_TS) AS distinct_count FROM installments_payments
UNION ALL SELECT 'pos_cash_balance' AS table_name, 'SK_ID_PREV' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE SK_ID_PREV IS NULL) AS null_count, COUNT(DISTINCT SK_ID_PREV) AS distinct_count FROM pos_cash_balance
UNION ALL SELECT 'pos_cash_balance' AS table_name, 'SK_ID_CURR' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) AS null_count, COUNT(DISTINCT SK_ID_CURR) AS distinct_count FROM pos_cash_balance
UNION ALL SELECT 'pos_cash_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE MONTHS_BALANCE IS NULL) AS null_count, COUNT(DISTINCT MONTHS_BALANCE) AS distinct_count FROM pos_cash_balance
UNION ALL SELECT 'pos_cash_balance' AS table_name, 'CNT_INSTALMENT' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE CNT_INSTALMENT IS NULL OR isnan(CNT_INSTALMENT)) AS null_count, COUNT(DISTINCT CNT_INSTALMENT) FILTER (WHERE NOT isnan(CNT_INSTALMENT)) AS distinct_count FROM pos_cash_balance
UNION ALL SELECT 'pos_cash_balance' AS table_name, 'CNT_INSTALMENT_FUTURE' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE CNT_INSTALMENT_FUTURE IS NULL OR isnan(CNT_INSTALMENT_FUTURE)) AS null_count, COUNT(DISTINCT CNT_INSTALMENT_FUTURE) FILTER (WHERE NOT isnan(CNT_INSTALMENT_FUTURE)) AS distinct_count FROM pos_cash_balance
UNION ALL SELECT 'pos_cash_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) AS null_count, COUNT(DISTINCT NAME_CONTRACT_STATUS) AS distinct_count FROM pos_cash_balance
UNION ALL SELECT 'pos_cash_balance' AS table_name, 'SK_DPD' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE SK_DPD IS NULL) AS null_count, COUNT(DISTINCT SK_DPD) AS distinct_count FROM pos_cash_balance
UNION ALL SELECT 'credit_card_balance' AS table_name, 'SK_ID_PREV' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE SK_ID_PREV IS NULL) AS null_count, COUNT(DISTINCT SK_ID_PREV) AS distinct_count FROM credit_card_balance
UNION ALL SELECT 'credit_card_balance' AS table_name, 'SK_ID_CURR' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) AS null_count, COUNT(DISTINCT SK_ID_CURR) AS distinct_count FROM credit_card_balance
UNION ALL SELECT 'credit_card_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE MONTHS_BALANCE IS NULL) AS null_count, COUNT(DISTINCT MONTHS_BALANCE) AS distinct_count FROM credit_card_balance
UNION ALL SELECT 'credit_card_balance' AS table_name, 'AMT_BALANCE' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE AMT_BALANCE IS NULL OR isnan(AMT_BALANCE)) AS null_count, COUNT(DISTINCT AMT_BALANCE) FILTER (WHERE NOT isnan(AMT_BALANCE)) AS distinct_count FROM credit_card_balance
UNION ALL SELECT 'credit_card_balance' AS table_name, 'AMT_CREDIT_LIMIT_ACTUAL' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE AMT_CREDIT_LIMIT_ACTUAL IS NULL) AS null_count, COUNT(DISTINCT AMT_CREDIT_LIMIT_ACTUAL) AS distinct_count FROM credit_card_balance
UNION ALL SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_CURRENT' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE AMT_DRAWINGS_CURRENT IS NULL OR isnan(AMT_DRAWINGS_CURRENT)) AS null_count, COUNT(DISTINCT AMT_DRAWINGS_CURRENT) FILTER (WHERE NOT isnan(AMT_DRAWINGS_CURRENT)) AS distinct_count FROM credit_card_balance
UNION ALL SELECT 'credit_card_balance' AS table_name, 'AMT_PAYMENT_CURRENT' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE AMT_PAYMENT_CURRENT IS NULL OR isnan(AMT_PAYMENT_CURRENT)) AS null_count, COUNT(DISTINCT AMT_PAYMENT_CURRENT) FILTER (WHERE NOT isnan(AMT_PAYMENT_CURRENT)) AS distinct_count FROM credit_card_balance
UNION ALL SELECT 'credit_card_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) AS null_count, COUNT(DISTINCT NAME_CONTRACT_STATUS) AS distinct_count FROM credit_card_balance
UNION ALL SELECT 'credit_card_balance' AS table_name, 'SK_DPD' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE SK_DPD IS NULL) AS null_count, COUNT(DISTINCT SK_DPD) AS distinct_count FROM credit_card_balance
