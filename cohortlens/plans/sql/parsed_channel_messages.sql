-- Each message once, with its status and typed values.
WITH objects AS (
    SELECT DISTINCT message_id,
        CASE WHEN NOT json_valid(payload) THEN NULL WHEN json_type(payload) = 'OBJECT' THEN payload
        END AS body
    FROM channel_messages
), judged AS (
    SELECT message_id,
        body ->> 'cus_cust_id' AS customer,
        body ->> 'data_aquisicao' AS logged_on,
        body ->> 'dt_congrats' AS logged_at,
        body ->> 'flag_canal_aquisicao_simp' AS channel,
        CASE
            WHEN body IS NULL THEN 'bad_json'
            WHEN NOT regexp_full_match(customer, '\d{1,18}') THEN 'bad_customer'
            WHEN NOT regexp_full_match(logged_on, '\d{4}-\d\d-\d\d')
                OR logged_on IS NOT NULL AND try_cast(logged_on AS DATE) IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(
                    logged_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
                OR logged_at IS NOT NULL AND try_cast(logged_at AS TIMESTAMP) IS NULL
                THEN 'bad_time'
            ELSE 'ok'
        END AS status
    FROM objects
)
SELECT message_id, status,
    if(status = 'ok', customer, NULL)::BIGINT AS cus_cust_id,
    if(status = 'ok', logged_on, NULL)::DATE AS data_aquisicao,
    if(status = 'ok', logged_at, NULL)::TIMESTAMP AS dt_congrats,
    if(status = 'ok', channel, NULL) AS flag_canal_aquisicao_simp
FROM judged
