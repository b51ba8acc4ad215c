WITH owing AS (
    SELECT safra, cus_cust_id, sum(deuda_over30_mob3) AS amount,
        row_number() OVER (PARTITION BY safra ORDER BY amount DESC) AS place,
        count(*) OVER (PARTITION BY safra) AS n
    FROM ({{cohort_accounts}})
    WHERE cus_cust_id IS NOT NULL AND deuda_over30_mob3 > 0
    GROUP BY safra, cus_cust_id
), gaps AS (
    SELECT safra, sum(a.amount - b.amount) AS gap
    FROM owing a JOIN owing b USING (safra)
    WHERE a.amount >= b.amount
    GROUP BY ALL
)
SELECT safra, n AS debtors, sum(amount) AS overdue_total,
    100 * sum(amount) FILTER (place <= ceil(n / 100)) / overdue_total AS top1_pct,
    100 * sum(amount) FILTER (place <= ceil(n / 10)) / overdue_total AS top10_pct,
    gap / overdue_total / n AS gini
FROM owing JOIN gaps USING (safra)
GROUP BY safra, n, gap
