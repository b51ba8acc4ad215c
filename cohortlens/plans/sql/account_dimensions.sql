SELECT cus_cust_id, fecha_conversao, a.name AS dim_nome, a.val AS dim_val
FROM ({{described_accounts}}), LATERAL ({{attribute_list}}) a
