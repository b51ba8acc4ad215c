-- Every source row with its cohort, segment, policy, channel and filled attributes.
WITH rules AS (FROM policy_rules)
SELECT
    a.* REPLACE (
        coalesce(range_bureau, 'N/D') AS range_bureau,
        coalesce(rating_tc, 'S/R') AS rating_tc,
        coalesce(flag_app_ativo, 'N/D') AS flag_app_ativo,
        coalesce(flag_sellers, 'N/D') AS flag_sellers,
        coalesce(nise_tag, 'N/D') AS nise_tag
    ),
    ccard_global_limit_amt_lc AS credit,
    strftime(fecha_conversao, '%Y-%m') AS safra,
    if(a.grupo_especial = 'BAU-' OR contains(upper(a.grupo_especial), 'MTC'), 'micro_tc', 'tc_full')
        AS segmento,
    w.rule_id,
    w.politica,
    coalesce(t.canal, 'N/D') AS canal,
    t.canal IS NOT NULL AS matched
FROM accounts a
LEFT JOIN ({{label_winners}}) w USING (grupo_especial)
LEFT JOIN ({{customer_touches}}) t
    ON t.cus_cust_id = a.cus_cust_id AND t.data_aquisicao = a.fecha_conversao
