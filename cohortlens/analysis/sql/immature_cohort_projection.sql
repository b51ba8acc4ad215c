WITH kept AS (
    SELECT *, deuda_mob3 IS NOT NULL AND deuda_over30_mob3 IS NOT NULL AS ripe
    FROM ({{cohort_accounts}})
    WHERE deuda_mob1 IS NOT NULL AND deuda_over6_mob1 IS NOT NULL
), factors AS (
    SELECT segmento, sum(deuda_mob3) / nullif(sum(deuda_mob1), 0) AS debt_factor,
        sum(deuda_over30_mob3) / nullif(sum(deuda_over6_mob1), 0) AS overdue_factor
    FROM kept
    WHERE ripe
    GROUP BY ALL
), developed AS (
    SELECT *, if(ripe, deuda_mob3, deuda_mob1 * debt_factor) AS debt,
        if(ripe, deuda_over30_mob3, deuda_over6_mob1 * overdue_factor) AS overdue
    FROM kept LEFT JOIN factors USING (segmento)
)
SELECT safra, segmento, count(*) FILTER (ripe) AS matured, count(*) FILTER (NOT ripe) AS pending,
    debt_factor, overdue_factor,
    if(count(debt + overdue) = count(*), 100 * sum(overdue) / nullif(sum(debt), 0), NULL)
        AS projected_over30
FROM developed
GROUP BY ALL
