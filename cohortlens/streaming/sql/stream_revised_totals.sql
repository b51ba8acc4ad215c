WITH merged AS ({{merge_revisions}})
SELECT safra, segmento, count(*) AS cl, sum(credit) AS limit_total,
    coalesce(sum(deuda_mob3), 0) AS debt_total,
    coalesce(sum(deuda_over30_mob3), 0) AS overdue_total
FROM (WITH accounts AS (FROM merged) FROM ({{cohort_accounts}}))
GROUP BY ALL
