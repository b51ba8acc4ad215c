WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY segmento ORDER BY credit) - 1 AS smaller,
        count(*) OVER (PARTITION BY segmento) AS n
    FROM ({{cohort_accounts}})
)
SELECT segmento, (1 + 10 * smaller // n)::INT AS decile, min(credit) AS min_limit,
    max(credit) AS max_limit, count(*) AS cl, 100 * avg(tpv_d30 / credit) AS d30,
    100 * sum(deuda_over30_mob3) / nullif(sum(deuda_mob3), 0) AS over30
FROM ranked
GROUP BY ALL
