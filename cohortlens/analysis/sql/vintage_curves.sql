SELECT safra, politica, mob, count(*) AS cl, count(*) FILTER (reached) AS matured,
    sum(debt) FILTER (reached) AS debt_total,
    sum(overdue) FILTER (reached) AS overdue_total,
    100 * overdue_total / nullif(debt_total, 0) AS value_pct,
    100 * avg((overdue > 0)::INT) FILTER (reached) AS account_pct
FROM (SELECT *, debt IS NOT NULL AND overdue IS NOT NULL AS reached FROM ({{monthly_debt}}))
WHERE politica IS NOT NULL
GROUP BY safra, politica, mob
