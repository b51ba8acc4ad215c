WITH counts AS (
    SELECT safra, a.name AS dim_nome, a.val, count(*) AS n
    FROM ({{cohort_accounts}}), LATERAL ({{attribute_list}}) a
    GROUP BY ALL
), compared AS (
    SELECT later.safra, dim_nome, val, sum(if(c.safra = later.safra, n, 0)) AS own,
        sum(if(c.safra = later.safra, 0, n)) AS base
    FROM (SELECT DISTINCT safra FROM counts WHERE safra > '2025-06') later
    JOIN counts c ON c.safra = later.safra OR c.safra <= '2025-06'
    GROUP BY later.safra, dim_nome, val
), shares AS (
    SELECT *, (own + 1 / 2) / (sum(own) OVER w + count(*) OVER w / 2) AS p,
        (base + 1 / 2) / (sum(base) OVER w + count(*) OVER w / 2) AS q
    FROM compared
    WINDOW w AS (PARTITION BY safra, dim_nome)
)
SELECT safra, dim_nome, count(*)::INT AS value_count, sum(own)::BIGINT AS cl,
    sum(base)::BIGINT AS baseline_cl, sum((p - q) * ln(p / q)) AS psi
FROM shares
GROUP BY ALL
HAVING baseline_cl > 0
