SELECT NAME_CONTRACT_TYPE, COUNT(*) AS applications,
       COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS approvals,
       CAST(COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) / NULLIF(COUNT(NAME_CONTRACT_STATUS), 0) AS approval_rate
FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
