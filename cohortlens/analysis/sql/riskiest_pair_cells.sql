WITH kept AS ({{indebted_accounts}}),
cohorts AS (
    SELECT safra, (100 * sum(deuda_mob3))::HUGEINT AS d,
        (100 * sum(deuda_over30_mob3))::HUGEINT AS o
    FROM kept
    GROUP BY ALL
), cells AS (
    SELECT safra, a.name AS dim1, a.val AS val1, b.name AS dim2, b.val AS val2, count(*) AS cl,
        sum(deuda_mob3) AS debt_total, sum(deuda_over30_mob3) AS overdue_total
    FROM kept, LATERAL ({{attribute_list}}) a, LATERAL ({{attribute_list}}) b
    WHERE a.policy_place < b.policy_place
    GROUP BY ALL
), judged AS (
    SELECT cells.*,
        (2 * ((100 * overdue_total)::HUGEINT * d - (100 * debt_total)::HUGEINT * o) + d) // (2 * d)
            AS cents
    FROM cells JOIN cohorts USING (safra)
)
SELECT safra,
    row_number() OVER (PARTITION BY safra ORDER BY cents DESC, dim1, dim2, val1, val2)::INT
        AS cell_rank,
    * EXCLUDE (safra, cents),
    (cents::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS excess
FROM judged
WHERE cents > 0
QUALIFY cell_rank <= 10
