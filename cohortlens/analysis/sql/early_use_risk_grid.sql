SELECT segmento,
    CASE
        WHEN tpv_d0 >= 0.8 * credit::DECIMAL(30, 2) THEN 'heavy'
        WHEN tpv_d0 > 0 THEN 'some'
        WHEN tpv_d0 <= 0 THEN 'none'
        ELSE 'unknown'
    END AS use_band,
    CASE
        WHEN tpv_d0 IS NULL OR tpv_pix_d0 IS NULL THEN 'unknown'
        WHEN least(tpv_d0, tpv_pix_d0) <= 0 THEN 'none'
        WHEN tpv_pix_d0 >= tpv_d0 - tpv_pix_d0 THEN 'mostly'
        ELSE 'some'
    END AS pix_band,
    count(*) AS cl,
    100 * sum(deuda_over6_mob1) / nullif(sum(deuda_mob1), 0) AS over6,
    100 * sum(deuda_over15_mob2) / nullif(sum(deuda_mob2), 0) AS over15,
    100 * sum(deuda_over30_mob3) / nullif(sum(deuda_mob3), 0) AS over30
FROM ({{cohort_accounts}})
GROUP BY ALL
