WITH p AS (
  SELECT SK_ID_CURR, MAX(SK_DPD) AS pos_max_dpd, COUNT(*) FILTER (WHERE SK_DPD > 0) AS pos_months_dpd
  FROM (SELECT DISTINCT ON (SK_ID_PREV, MONTHS_BALANCE) * FROM pos_cash_balance) GROUP BY 1
), c AS (
  SELECT SK_ID_CURR, MAX(SK_DPD) AS cc_max_dpd, COUNT(*) FILTER (WHERE SK_DPD > 0) AS cc_months_dpd
  FROM (SELECT DISTINCT ON (SK_ID_PREV, MONTHS_BALANCE) * FROM credit_card_balance) GROUP BY 1
)
SELECT COALESCE(p.SK_ID_CURR, c.SK_ID_CURR) AS SK_ID_CURR, CAST(p.pos_max_dpd AS INTEGER) AS pos_max_dpd,
       COALESCE(p.pos_months_dpd, 0) AS pos_months_dpd, CAST(c.cc_max_dpd AS INTEGER) AS cc_max_dpd,
       COALESCE(c.cc_months_dpd, 0) AS cc_months_dpd
FROM p FULL OUTER JOIN c ON p.SK_ID_CURR = c.SK_ID_CURR
