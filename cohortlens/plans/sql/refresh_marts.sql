SELECT section, mart, count(cl) AS mart_rows, coalesce(sum(cl), 0)::BIGINT AS cl_total,
    count(DISTINCT entry) AS entries
FROM ({{mart_names}})
LEFT JOIN ({{all_mart_rows}}) USING (mart)
GROUP BY ALL
