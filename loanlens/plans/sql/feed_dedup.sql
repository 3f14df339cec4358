SELECT 'loan_applications' AS table_name, (SELECT COUNT(*) FROM loan_applications) AS rows_in, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS rows_out
UNION ALL SELECT 'previous_application', (SELECT COUNT(*) FROM previous_application), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM previous_application))
UNION ALL SELECT 'bureau', (SELECT COUNT(*) FROM bureau), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bureau))
UNION ALL SELECT 'bureau_balance', (SELECT COUNT(*) FROM bureau_balance), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bureau_balance))
UNION ALL SELECT 'installments_payments', (SELECT COUNT(*) FROM installments_payments), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM installments_payments))
UNION ALL SELECT 'pos_cash_balance', (SELECT COUNT(*) FROM pos_cash_balance), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM pos_cash_balance))
UNION ALL SELECT 'credit_card_balance', (SELECT COUNT(*) FROM credit_card_balance), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM credit_card_balance))
