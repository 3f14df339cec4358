WITH h AS (SELECT DISTINCT SK_ID_CURR, SK_ID_BUREAU, MONTHS_BALANCE AS m, AMT_DEBT
           FROM bureau_debt_history JOIN bureau USING (SK_ID_BUREAU) WHERE AMT_DEBT IS NOT NULL AND SK_ID_CURR IS NOT NULL),
p AS (SELECT DISTINCT SK_ID_CURR, m FROM h),
-- each credit's latest report up to a month, and up to six months earlier
d AS (SELECT p.SK_ID_CURR, p.m, SK_ID_BUREAU, ARG_MAX(AMT_DEBT, h.m) AS now, ARG_MAX(AMT_DEBT, h.m) FILTER (WHERE h.m <= p.m - 6) AS earlier
      FROM p JOIN h ON h.SK_ID_CURR = p.SK_ID_CURR AND h.m <= p.m GROUP BY 1, 2, 3),
t AS (SELECT SK_ID_CURR, m AS MONTHS_BALANCE, COUNT(*) AS credits, ROUND(SUM(now), 2) AS total_debt, ROUND(SUM(earlier), 2) AS debt_6m_before FROM d GROUP BY 1, 2)
SELECT *, CASE WHEN debt_6m_before > 0 THEN total_debt / debt_6m_before END AS debt_growth FROM t
