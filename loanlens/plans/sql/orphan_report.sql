WITH links AS (
  SELECT 'previous_application.SK_ID_CURR' AS link, c.SK_ID_CURR AS k, EXISTS (SELECT 1 FROM loan_applications p WHERE p.SK_ID_CURR = c.SK_ID_CURR) AS found FROM previous_application c
  UNION ALL SELECT 'bureau.SK_ID_CURR', c.SK_ID_CURR, EXISTS (SELECT 1 FROM loan_applications p WHERE p.SK_ID_CURR = c.SK_ID_CURR) FROM bureau c
  UNION ALL SELECT 'installments_payments.SK_ID_CURR', c.SK_ID_CURR, EXISTS (SELECT 1 FROM loan_applications p WHERE p.SK_ID_CURR = c.SK_ID_CURR) FROM installments_payments c
  UNION ALL SELECT 'bureau_balance.SK_ID_BUREAU', c.SK_ID_BUREAU, EXISTS (SELECT 1 FROM bureau p WHERE p.SK_ID_BUREAU = c.SK_ID_BUREAU) FROM bureau_balance c
  UNION ALL SELECT 'installments_payments.SK_ID_PREV', c.SK_ID_PREV, EXISTS (SELECT 1 FROM previous_application p WHERE p.SK_ID_PREV = c.SK_ID_PREV) FROM installments_payments c
  UNION ALL SELECT 'pos_cash_balance.SK_ID_PREV', c.SK_ID_PREV, EXISTS (SELECT 1 FROM previous_application p WHERE p.SK_ID_PREV = c.SK_ID_PREV) FROM pos_cash_balance c
  UNION ALL SELECT 'credit_card_balance.SK_ID_PREV', c.SK_ID_PREV, EXISTS (SELECT 1 FROM previous_application p WHERE p.SK_ID_PREV = c.SK_ID_PREV) FROM credit_card_balance c
)
SELECT link, COUNT(*) FILTER (WHERE k IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE k IS NOT NULL AND NOT found) AS orphan_rows,
       COUNT(DISTINCT k) FILTER (WHERE k IS NOT NULL AND NOT found) AS orphan_ids
FROM links GROUP BY 1
