SELECT coalesce(safra, 'N/D') AS safra, check_name, count(*) AS checked,
    count(*) FILTER (fails) AS failed
FROM ({{described_accounts}}), LATERAL (VALUES
    ('null_customer', cus_cust_id IS NULL),
    ('future_date', fecha_conversao > DATE '2026-05-20'),
    ('bad_limit', credit IS NULL OR credit <= 0),
    ('negative_amount', list_min([
        credit, tpv_d0, tpv_d3, tpv_d7, tpv_d14, tpv_d30, tpv_pix_d0, tpv_pix_d30, deuda_mob1,
        deuda_mob2, deuda_mob3, deuda_over6_mob1, deuda_over15_mob2, deuda_over30_mob3]) < 0),
    ('spend_decreases', tpv_d3 < tpv_d0 OR tpv_d7 < greatest(tpv_d0, tpv_d3)
        OR tpv_d14 < greatest(tpv_d0, tpv_d3, tpv_d7)
        OR tpv_d30 < greatest(tpv_d0, tpv_d3, tpv_d7, tpv_d14)),
    ('pix_above_spend', tpv_pix_d0 > tpv_d0 OR tpv_pix_d30 > tpv_d30),
    ('overdue_above_debt', deuda_over6_mob1 > deuda_mob1 OR deuda_over15_mob2 > deuda_mob2
        OR deuda_over30_mob3 > deuda_mob3),
    ('one_sided_debt', 1 IN (list_count([deuda_mob1, deuda_over6_mob1]),
        list_count([deuda_mob2, deuda_over15_mob2]), list_count([deuda_mob3, deuda_over30_mob3])))
) checks(check_name, fails)
GROUP BY ALL
