-- Every successfully scored case, once.
SELECT DISTINCT * FROM risk_log WHERE score BETWEEN 0 AND 1
