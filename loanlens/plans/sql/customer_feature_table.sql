WITH ba AS (
  SELECT SK_ID_CURR, SUM(AMT_CREDIT_SUM) AS total_credit, SUM(AMT_CREDIT_SUM_DEBT) AS total_debt,
         SUM(AMT_CREDIT_SUM_DEBT) / NULLIF(SUM(AMT_CREDIT_SUM), 0) AS bureau_debt_ratio
  FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
), il AS (
  SELECT SK_ID_CURR, AVG(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS avg_days_late FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
), pa AS (
  SELECT SK_ID_CURR,
         AVG(AMT_APPLICATION - TRY_CAST(NULLIF(regexp_extract(AMT_CREDIT, '^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS avg_diff_requested_approved,
         COUNT(SK_ID_PREV) AS prev_contract_count, COUNT(DISTINCT NAME_CONTRACT_TYPE) AS contract_type_diversity
  FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
), sv AS (
  SELECT b.SK_ID_CURR, COUNT(*) AS severe_dpd_count FROM bureau_balance bb JOIN bureau b ON bb.SK_ID_BUREAU = b.SK_ID_BUREAU
  WHERE bb.STATUS = '5' AND b.SK_ID_CURR IS NOT NULL GROUP BY 1
), ph AS (
  SELECT SK_ID_CURR, SUM(CNT_INSTALMENT_FUTURE) AS future_pos_installments FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
), cu AS (
  SELECT SK_ID_CURR, AVG(AMT_DRAWINGS_CURRENT / NULLIF(CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE), 0)) AS avg_cc_utilization
  FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
)
SELECT a.SK_ID_CURR, a.TARGET, ba.total_credit, ba.total_debt, ba.bureau_debt_ratio, il.avg_days_late,
       pa.avg_diff_requested_approved, COALESCE(sv.severe_dpd_count, 0) AS severe_dpd_count, ph.future_pos_installments,
       cu.avg_cc_utilization, pa.prev_contract_count, pa.contract_type_diversity
FROM loan_applications a
LEFT JOIN ba ON a.SK_ID_CURR = ba.SK_ID_CURR LEFT JOIN il ON a.SK_ID_CURR = il.SK_ID_CURR
LEFT JOIN pa ON a.SK_ID_CURR = pa.SK_ID_CURR LEFT JOIN sv ON a.SK_ID_CURR = sv.SK_ID_CURR
LEFT JOIN ph ON a.SK_ID_CURR = ph.SK_ID_CURR LEFT JOIN cu ON a.SK_ID_CURR = cu.SK_ID_CURR
