WITH outcomes AS (
    SELECT cus_cust_id, data_aquisicao, canal,
        min(fecha_conversao - data_aquisicao) FILTER (fecha_conversao >= data_aquisicao) AS wait,
        count(a.cus_cust_id) AS conversions
    FROM ({{customer_touches}}) LEFT JOIN accounts a USING (cus_cust_id)
    GROUP BY ALL
)
SELECT strftime(data_aquisicao, '%Y-%m') AS log_month, canal, count(*) AS customer_days,
    count(*) FILTER (wait = 0) AS same_day, count(*) FILTER (wait <= 7) AS within_7_days,
    count(*) FILTER (conversions = 0) AS never_converted,
    100 * within_7_days / customer_days AS conversion_pct
FROM outcomes
GROUP BY log_month, canal
