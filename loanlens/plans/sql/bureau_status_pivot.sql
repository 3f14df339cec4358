SELECT b.SK_ID_CURR,
       COUNT(*) FILTER (WHERE bb.STATUS = '0') AS months_s0,
       COUNT(*) FILTER (WHERE bb.STATUS = '1') AS months_s1,
       COUNT(*) FILTER (WHERE bb.STATUS = '2') AS months_s2,
       COUNT(*) FILTER (WHERE bb.STATUS = '3') AS months_s3,
       COUNT(*) FILTER (WHERE bb.STATUS = '4') AS months_s4,
       COUNT(*) FILTER (WHERE bb.STATUS = '5') AS months_s5,
       COUNT(*) FILTER (WHERE bb.STATUS = 'C') AS months_c,
       COUNT(*) FILTER (WHERE bb.STATUS = 'X') AS months_x,
       COUNT(*) AS months_total
FROM bureau_balance bb JOIN bureau b ON bb.SK_ID_BUREAU = b.SK_ID_BUREAU
WHERE b.SK_ID_CURR IS NOT NULL GROUP BY 1
