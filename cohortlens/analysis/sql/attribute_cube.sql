SELECT safra, segmento, range_bureau, rating_tc, flag_app_ativo, flag_sellers, nise_tag,
    list_count([range_bureau, rating_tc, flag_app_ativo, flag_sellers, nise_tag])::INT AS depth,
    count(*) AS cl,
    100 * avg(tpv_d30 / credit) AS d30,
    100 * avg(if(tpv_d30 >= 0.8 * credit::DECIMAL(30, 2), 1, 0)) AS u30,
    100 * sum(deuda_over30_mob3) / nullif(sum(deuda_mob3), 0) AS over30
FROM ({{cohort_accounts}})
GROUP BY safra, segmento, CUBE (range_bureau, rating_tc, flag_app_ativo, flag_sellers, nise_tag)
