SELECT cus_cust_id, fecha_conversao, safra, canal, matched FROM ({{cohort_accounts}})
