SELECT coalesce(a.politica, '(none)') AS live_policy,
    coalesce(d.politica, '(none)') AS draft_policy,
    a.politica IS DISTINCT FROM d.politica AS moved,
    count(*) AS cl, count(DISTINCT grupo_especial) AS label_count, sum(credit) AS limit_total,
    100 * avg(tpv_d30 / credit) AS d30,
    100 * sum(deuda_over30_mob3) / nullif(sum(deuda_mob3), 0) AS over30
FROM ({{cohort_accounts}}) a
LEFT JOIN (WITH rules AS (FROM draft_rules) FROM ({{label_winners}})) d USING (grupo_especial)
GROUP BY ALL
