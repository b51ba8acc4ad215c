SELECT concat_ws('||', segmento, politica, safra) AS view_key,
    dim1_nome || '||' || dim2_nome AS pair_key,
    list(struct_pack(val1 := dim1_val, val2 := dim2_val, cl, d0, d7, d30, u0, u30,
                     over6, over15, over30) ORDER BY dim1_val, dim2_val) AS tuples
FROM ({{mirrored_policy_pairs}})
GROUP BY ALL
