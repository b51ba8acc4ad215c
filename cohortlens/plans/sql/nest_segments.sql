SELECT segmento,
    list(struct_pack(safra, cl, d0, d3, d7, d14, d30, u80d0, u80d7, u80d30, over30)
         ORDER BY safra) AS cohorts
FROM ({{segment_summary}})
GROUP BY ALL
