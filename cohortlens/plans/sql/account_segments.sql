SELECT cus_cust_id, fecha_conversao, grupo_especial, segmento FROM ({{described_accounts}})
