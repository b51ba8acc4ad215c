WITH mart AS ({{channel_by_pair}})
SELECT concat_ws('||', canal, safra, segmento) AS view_key, dim1 || '||' || dim2 AS pair_key,
    list(struct_pack(val1, val2, cl, d0, d7, d30, u0, u30, over6, over15, over30)
         ORDER BY val1, val2) AS tuples
FROM (
    FROM mart
    UNION ALL
    SELECT * REPLACE (dim2 AS dim1, val2 AS val1, dim1 AS dim2, val1 AS val2) FROM mart
)
GROUP BY ALL
