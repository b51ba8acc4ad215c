SELECT cus_cust_id, fecha_conversao, grupo_especial, politica FROM ({{described_accounts}})
