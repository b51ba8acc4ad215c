SELECT DISTINCT ON (a.account)
    a.cus_cust_id, fecha_conversao, coalesce(t.canal, 'N/D') AS canal,
    (fecha_conversao - data_aquisicao)::INT AS lag_days, dt_congrats
FROM (SELECT *, row_number() OVER () AS account FROM ({{cohort_accounts}})) a
LEFT JOIN ({{customer_touches}}) t
    ON t.cus_cust_id = a.cus_cust_id AND fecha_conversao - data_aquisicao BETWEEN 0 AND 7
ORDER BY data_aquisicao DESC
