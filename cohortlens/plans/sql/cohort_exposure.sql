SELECT safra, count(*) AS cl, sum(credit) AS limit_total, sum(deuda_mob3) AS debt_total,
    sum(deuda_over30_mob3) AS overdue_total
FROM ({{cohort_accounts}})
GROUP BY ALL
