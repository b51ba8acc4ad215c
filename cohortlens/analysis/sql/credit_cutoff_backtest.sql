WITH cells AS (
    SELECT segmento, rating_tc, range_bureau,
        count(*) FILTER (past) AS past_cl,
        100 * (sum(100 * deuda_over30_mob3) FILTER (past)
               / nullif(sum(100 * deuda_mob3) FILTER (past), 0)) AS past_over30,
        count(*) FILTER (NOT past) AS cl,
        coalesce(sum(tpv_d30) FILTER (NOT past), 0) AS spend,
        coalesce(sum(deuda_mob3) FILTER (NOT past), 0) AS debt,
        coalesce(sum(deuda_over30_mob3) FILTER (NOT past), 0) AS overdue
    FROM (SELECT *, fecha_conversao < DATE '2025-12-01' AS past FROM ({{cohort_accounts}}))
    WHERE deuda_mob3 IS NOT NULL AND deuda_over30_mob3 IS NOT NULL
    GROUP BY ALL
)
SELECT segmento, rating_tc, range_bureau, past_cl, past_over30,
    (row_number() OVER approved)::INT AS cutoff_rank,
    (sum(cl) OVER approved)::BIGINT AS approved_cl,
    100 * approved_cl / nullif(sum(cl) OVER segment, 0) AS approved_pct,
    sum(spend) OVER approved AS approved_spend,
    100 * sum(overdue) OVER approved / nullif(sum(debt) OVER approved, 0) AS approved_over30,
    100 * (sum(overdue) OVER segment - sum(overdue) OVER approved)
        / nullif(sum(debt) OVER segment - sum(debt) OVER approved, 0) AS declined_over30
FROM cells
WINDOW segment AS (PARTITION BY segmento),
    approved AS (PARTITION BY segmento ORDER BY past_over30 NULLS LAST, rating_tc, range_bureau)
