WITH counted AS (
    SELECT segmento, a.name AS dim_nome, a.val AS dim_val,
        count(*) FILTER (deuda_over30_mob3 <= 0) AS goods,
        count(*) FILTER (deuda_over30_mob3 > 0) AS bads
    FROM ({{cohort_accounts}}), LATERAL ({{attribute_list}}) a
    WHERE deuda_over30_mob3 IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, (goods + 0.5) / (sum(goods) OVER w + count(*) OVER w / 2) AS g,
        (bads + 0.5) / (sum(bads) OVER w + count(*) OVER w / 2) AS b
    FROM counted
    WINDOW w AS (PARTITION BY segmento, dim_nome)
)
SELECT * EXCLUDE (g, b), ln(g / b) AS woe,
    sum((g - b) * woe) OVER (PARTITION BY segmento, dim_nome) AS information_value
FROM shares
