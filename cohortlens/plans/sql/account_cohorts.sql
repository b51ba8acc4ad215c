SELECT cus_cust_id, fecha_conversao, safra FROM ({{described_accounts}})
