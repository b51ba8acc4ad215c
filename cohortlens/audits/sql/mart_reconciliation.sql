WITH expected AS (
    SELECT safra, segmento, mart,
        count(*) FILTER (politica IS NOT NULL OR NOT needs_policy) AS expected_cl
    FROM ({{cohort_accounts}}), LATERAL ({{mart_names}})
    GROUP BY ALL
), stored AS (
    SELECT safra, segmento, mart, slice, count(*) AS n, sum(cl)::BIGINT AS cl
    FROM ({{all_mart_rows}})
    GROUP BY ALL
)
SELECT safra, segmento, mart, expected_cl, coalesce(sum(n), 0)::BIGINT AS mart_rows,
    count(slice)::INT AS slices, coalesce(min(cl), 0) AS min_cl, coalesce(max(cl), 0) AS max_cl,
    min_cl = expected_cl AND max_cl = expected_cl AS balanced
FROM expected LEFT JOIN stored USING (safra, segmento, mart)
GROUP BY safra, segmento, mart, expected_cl
