WITH merged AS ({{merge_revisions}})
SELECT stage, mart, safra, count(*) AS mart_rows, sum(cl)::BIGINT AS cl_total,
    sum(d30::VARCHAR::DECIMAL(38, 2))::VARCHAR::DOUBLE AS d30_total,
    sum(over30::VARCHAR::DECIMAL(38, 2))::VARCHAR::DOUBLE AS over30_total
FROM (
    SELECT 'initial' AS stage, * FROM ({{all_mart_figures}})
    UNION ALL
    SELECT 'revised', * FROM (WITH accounts AS (FROM merged) FROM ({{all_mart_figures}}))
)
GROUP BY ALL
