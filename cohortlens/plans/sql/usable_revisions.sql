-- Each revision that names an account, once.
SELECT DISTINCT * FROM account_revisions
WHERE cus_cust_id IS NOT NULL AND fecha_conversao IS NOT NULL
