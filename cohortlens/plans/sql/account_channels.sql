SELECT cus_cust_id, fecha_conversao, canal FROM ({{described_accounts}})
