WITH entries AS (
    SELECT cus_cust_id, min(data_aquisicao) AS entered, arg_min(canal, data_aquisicao) AS canal
    FROM ({{customer_touches}}) WHERE data_aquisicao <= DATE '2026-05-20' GROUP BY ALL
), cards AS (
    SELECT cus_cust_id, min(fecha_conversao) AS converted
    FROM accounts WHERE fecha_conversao <= DATE '2026-05-20' GROUP BY ALL
), prospects AS (
    SELECT canal, (coalesce(converted, DATE '2026-05-20') - entered)::INT AS wait_days, converted,
        count(*) OVER (PARTITION BY canal ORDER BY wait_days DESC) AS at_risk
    FROM entries LEFT JOIN cards USING (cus_cust_id)
    WHERE (converted < entered) IS NOT TRUE
)
SELECT canal, wait_days, at_risk, count(*) AS conversions,
    100 * (1 - product(1 - conversions / at_risk) OVER (PARTITION BY canal ORDER BY wait_days))
        AS converted_pct
FROM prospects WHERE converted IS NOT NULL
GROUP BY canal, wait_days, at_risk
