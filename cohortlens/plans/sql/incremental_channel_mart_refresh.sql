WITH whole_log AS (
    FROM channel_log
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivery_id, loaded_at) FROM late_channel_events
), updates AS (
    SELECT strftime(fecha_conversao, '%Y-%m') AS safra,
        max(if(loaded_at < TIMESTAMP '2026-06-01', 1, 2)) AS touched_by
    FROM accounts a
    JOIN late_channel_events e
        ON e.cus_cust_id = a.cus_cust_id AND e.data_aquisicao = a.fecha_conversao
    WHERE fecha_conversao >= DATE '2025-04-01' AND ccard_global_limit_amt_lc > 0
    GROUP BY ALL
), marts AS (
    WITH channel_log AS (FROM whole_log)
    SELECT 'policy_by_channel' AS mart, * FROM ({{policy_by_channel}})
    UNION ALL BY NAME
    SELECT 'channel_by_dimension' AS mart, * RENAME (dim_nome AS dim1, dim_val AS val1)
    FROM ({{channel_by_dimension}})
    UNION ALL BY NAME
    SELECT 'channel_by_pair' AS mart, * FROM ({{channel_by_pair}})
)
SELECT mart, safra, segmento, politica, canal, dim1, val1, dim2, val2,
    cl, d0, d7, d30, u0, u30, over6, over15, over30, coalesce(touched_by, 0) AS last_update
FROM marts LEFT JOIN updates USING (safra)
