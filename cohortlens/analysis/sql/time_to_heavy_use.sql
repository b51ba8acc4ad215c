WITH speeds AS (
    SELECT *, 0.8 * credit::DECIMAL(30, 2) AS heavy,
        CASE
            WHEN tpv_d0 >= heavy THEN 'd0'
            WHEN tpv_d3 >= heavy THEN 'd3'
            WHEN tpv_d7 >= heavy THEN 'd7'
            WHEN tpv_d14 >= heavy THEN 'd14'
            WHEN tpv_d30 >= heavy THEN 'd30'
            WHEN tpv_d30 < heavy THEN 'never'
            ELSE 'unknown'
        END AS reached_at
    FROM ({{cohort_accounts}})
)
SELECT safra, segmento, reached_at, count(*) AS cl,
    100 * cl / sum(cl) OVER (PARTITION BY safra, segmento) AS share,
    100 * sum(deuda_over30_mob3) / nullif(sum(deuda_mob3), 0) AS over30
FROM speeds
GROUP BY safra, segmento, reached_at
