SELECT concat_ws('||', segmento, politica, safra) AS view_key,
    list(struct_pack(val := canal, cl, d0, d7, d30, u0, u30, over6, over15, over30)
         ORDER BY canal) AS records
FROM ({{policy_by_channel}})
GROUP BY ALL
