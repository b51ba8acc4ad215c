SELECT DISTINCT ON (cus_cust_id, data_aquisicao)
    cus_cust_id, data_aquisicao, dt_congrats,
    coalesce(flag_canal_aquisicao_simp, 'N/D') AS canal,
    count(*) OVER (PARTITION BY cus_cust_id, data_aquisicao) AS event_count
FROM channel_log
ORDER BY dt_congrats DESC NULLS LAST, canal
