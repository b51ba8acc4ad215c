WITH months AS (
    SELECT segmento, politica, safra, year(fecha_conversao) * 12 + month(fecha_conversao) AS m,
        count(*) AS cl, 100 * avg(tpv_d30 / credit) AS d30, sum(deuda_mob3) AS debt,
        sum(deuda_over30_mob3) AS overdue
    FROM ({{cohort_accounts}})
    GROUP BY ALL
)
SELECT segmento, politica, a.safra, a.cl, a.d30,
    max(b.cl) FILTER (b.m = a.m - 1) AS prev_cl,
    max(b.d30) FILTER (b.m = a.m - 1) AS prev_d30,
    sum(b.cl)::BIGINT AS cumulative_cl,
    100 * sum(b.overdue) FILTER (b.m >= a.m - 2) / nullif(sum(b.debt) FILTER (b.m >= a.m - 2), 0)
        AS over30_3m
FROM months a JOIN months b USING (segmento, politica)
WHERE b.m <= a.m
GROUP BY ALL
