SELECT strftime(fecha_conversao, '%Y-%m') AS safra,
    date_diff('month', fecha_conversao, revised_at) BETWEEN 0 AND if(day(revised_at) <= 14, 1, 0)
        AS parcial,
    count(*) AS revisions,
    count(*) FILTER (is_deleted) AS deletions,
    count(DISTINCT (cus_cust_id, fecha_conversao)) AS revised_keys,
    count(DISTINCT (cus_cust_id, fecha_conversao)) FILTER (known IS NULL) AS new_keys,
    max(revised_at::DATE - fecha_conversao)::INT AS max_lag_days
FROM ({{usable_revisions}})
LEFT JOIN (SELECT DISTINCT cus_cust_id, fecha_conversao, true AS known FROM accounts)
    USING (cus_cust_id, fecha_conversao)
GROUP BY ALL
