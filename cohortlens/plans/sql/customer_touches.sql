SELECT * EXCLUDE (event_count)
FROM ({{latest_channel_event}})
WHERE cus_cust_id IS NOT NULL AND data_aquisicao IS NOT NULL
