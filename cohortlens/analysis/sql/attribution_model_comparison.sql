WITH paths AS (
    SELECT safra, coalesce(t.canal, 'N/D') AS canal,
        row_number() OVER (PARTITION BY account ORDER BY data_aquisicao) AS step,
        count(*) OVER (PARTITION BY account) AS steps
    FROM (SELECT *, row_number() OVER () AS account FROM ({{cohort_accounts}})) a
    LEFT JOIN ({{customer_touches}}) t
        ON t.cus_cust_id = a.cus_cust_id AND fecha_conversao - data_aquisicao BETWEEN 0 AND 30
)
SELECT safra, canal, count(*) FILTER (step = 1) AS first_touch,
    count(*) FILTER (step = steps) AS last_touch, sum(1 / steps) AS shared_credit
FROM paths
GROUP BY ALL
