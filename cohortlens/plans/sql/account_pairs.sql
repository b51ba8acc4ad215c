SELECT cus_cust_id, fecha_conversao, a.name AS dim1, a.val AS val1, b.name AS dim2, b.val AS val2
FROM ({{described_accounts}}), LATERAL ({{attribute_list}}) a, LATERAL ({{attribute_list}}) b
WHERE a.policy_place < b.policy_place
