SELECT date_trunc('hour', dt_congrats) AS hour_start,
    coalesce(flag_canal_aquisicao_simp, 'N/D') AS canal, count(*) AS event_count,
    count(*) FILTER (cus_cust_id IS NULL OR data_aquisicao IS NULL) AS unjoinable,
    count(*) FILTER (data_aquisicao != dt_congrats::DATE) AS off_day
FROM (SELECT DISTINCT * FROM channel_log WHERE dt_congrats IS NOT NULL)
GROUP BY ALL
