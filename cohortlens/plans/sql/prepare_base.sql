SELECT cus_cust_id, fecha_conversao, safra, segmento, politica, canal,
    range_bureau, rating_tc, flag_app_ativo, flag_sellers, nise_tag, ccard_global_limit_amt_lc,
    COLUMNS('^tpv_(d\d+)$') / credit * 100 AS "pct_\1",
    COLUMNS('^deuda_')
FROM ({{cohort_accounts}})
