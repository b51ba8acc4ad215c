WITH candidates AS (
    SELECT cus_cust_id, data_aquisicao AS fecha_conversao,
        list(DISTINCT coalesce(flag_canal_aquisicao_simp, 'N/D')) AS channels
    FROM channel_log e JOIN ({{customer_touches}}) t USING (cus_cust_id, data_aquisicao)
    WHERE e.dt_congrats IS NOT DISTINCT FROM t.dt_congrats
    GROUP BY ALL
), judged AS (
    SELECT safra,
        CASE
            WHEN cus_cust_id IS NULL THEN 'no_customer'
            WHEN (cus_cust_id IN (SELECT cus_cust_id FROM channel_log)) IS NOT TRUE
                THEN 'never_logged'
            WHEN channels IS NULL THEN 'other_day_only'
            WHEN len(channels) > 1 THEN 'tied'
            WHEN channels = ['N/D'] THEN 'unnamed_channel'
            ELSE 'attributed'
        END AS outcome
    FROM ({{cohort_accounts}}) LEFT JOIN candidates USING (cus_cust_id, fecha_conversao)
)
SELECT safra, outcome, count(*) AS cl, 100 * cl / sum(cl) OVER (PARTITION BY safra) AS share
FROM judged
GROUP BY safra, outcome
