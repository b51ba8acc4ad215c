WITH own AS (
    SELECT safra, coalesce(politica, '(none)') AS politica,
        sum(deuda_mob3) / sum(sum(deuda_mob3)) OVER (PARTITION BY safra) AS w,
        100 * sum(deuda_over30_mob3) / sum(deuda_mob3) AS r
    FROM ({{indebted_accounts}})
    GROUP BY 1, 2
), carried AS (
    SELECT * REPLACE (strftime((safra || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m') AS safra)
    FROM own
)
SELECT safra, politica, coalesce(a.w, 0) AS weight, coalesce(b.w, 0) AS prev_weight,
    coalesce(a.r, b.r) AS rate, coalesce(b.r, a.r) AS prev_rate,
    (weight - prev_weight) * (rate + prev_rate) / 2 AS mix_effect,
    (rate - prev_rate) * (weight + prev_weight) / 2 AS rate_effect
FROM own a FULL JOIN carried b USING (safra, politica)
WHERE safra IN (SELECT safra FROM own INTERSECT SELECT safra FROM carried)
