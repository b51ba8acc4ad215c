SELECT safra, segmento, politica, canal, count(*) AS cl, count(DISTINCT cus_cust_id) AS customers,
    100 * avg(tpv_d30 / credit) AS d30,
    100 * avg(if(tpv_d30 >= 0.8 * credit::DECIMAL(30, 2), 1, 0)) AS u30,
    100 * sum(deuda_over30_mob3) / nullif(sum(deuda_mob3), 0) AS over30
FROM (SELECT * REPLACE (coalesce(politica, '(none)') AS politica) FROM ({{cohort_accounts}}))
GROUP BY CUBE (safra, segmento, politica, canal)
HAVING cl > 0
