SELECT cus_cust_id, fecha_conversao, range_bureau, rating_tc, flag_app_ativo, flag_sellers, nise_tag
FROM ({{described_accounts}})
