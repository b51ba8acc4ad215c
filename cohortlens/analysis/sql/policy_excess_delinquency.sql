WITH rated AS (
    SELECT *, sum(deuda_over30_mob3) OVER stratum / sum(deuda_mob3) OVER stratum AS rate
    FROM ({{indebted_accounts}})
    WINDOW stratum AS (PARTITION BY safra, segmento, rating_tc, range_bureau)
)
SELECT segmento, coalesce(politica, '(none)') AS politica, count(*) AS cl,
    sum(deuda_mob3) AS debt_total, sum(deuda_over30_mob3) AS overdue_total,
    sum(deuda_mob3 * rate) AS expected_overdue,
    overdue_total / nullif(expected_overdue, 0) AS excess_ratio
FROM rated
GROUP BY 1, 2
