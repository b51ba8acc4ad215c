SELECT coalesce(safra, 'N/D') AS safra,
    CASE
        WHEN fecha_conversao IS NULL THEN 'no_date'
        WHEN fecha_conversao < DATE '2025-04-01' THEN 'before_cutoff'
        WHEN credit IS NULL OR credit <= 0 THEN 'no_limit'
        WHEN politica IS NULL THEN 'no_policy'
        ELSE 'classified'
    END AS outcome,
    count(*) AS row_count, count(DISTINCT cus_cust_id) AS customers, sum(credit) AS limit_total
FROM ({{described_accounts}})
GROUP BY ALL
