SELECT concat_ws('||', canal, safra, segmento) AS view_key, dim_nome,
    list(struct_pack(val := dim_val, cl, d0, d7, d30, u0, u30, over6, over15, over30)
         ORDER BY dim_val) AS records
FROM ({{channel_by_dimension}})
GROUP BY ALL
