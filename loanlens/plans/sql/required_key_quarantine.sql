SELECT 'pos_cash_balance' AS source, COUNT(*) FILTER (WHERE SK_ID_CURR IS NOT NULL) AS kept, COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) AS quarantined FROM pos_cash_balance
UNION ALL SELECT 'bureau', COUNT(*) FILTER (WHERE SK_ID_CURR IS NOT NULL), COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) FROM bureau
UNION ALL SELECT 'bureau_balance', COUNT(*) FILTER (WHERE SK_ID_BUREAU IS NOT NULL), COUNT(*) FILTER (WHERE SK_ID_BUREAU IS NULL) FROM bureau_balance
UNION ALL SELECT 'credit_card_balance', COUNT(*) FILTER (WHERE SK_ID_CURR IS NOT NULL), COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) FROM credit_card_balance
UNION ALL SELECT 'installments_payments', COUNT(*) FILTER (WHERE SK_ID_CURR IS NOT NULL), COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) FROM installments_payments
UNION ALL SELECT 'previous_application', COUNT(*) FILTER (WHERE SK_ID_CURR IS NOT NULL), COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) FROM previous_application
