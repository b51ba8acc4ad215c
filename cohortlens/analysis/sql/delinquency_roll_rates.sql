WITH states AS (
    SELECT *,
        CASE
            WHEN debt IS NULL OR overdue IS NULL THEN 'unknown'
            WHEN overdue > 0 THEN 'overdue'
            WHEN debt > 0 THEN 'current'
            ELSE 'no_debt'
        END AS from_state,
        lead(from_state) OVER (PARTITION BY account ORDER BY mob) AS to_state
    FROM ({{monthly_debt}})
)
SELECT safra, segmento, mob AS from_mob, from_state, to_state, count(*) AS cl,
    sum(debt) AS debt_total,
    100 * cl / sum(cl) OVER (PARTITION BY safra, segmento, mob, from_state) AS roll_pct
FROM states
WHERE mob < 3
GROUP BY safra, segmento, mob, from_state, to_state
