WITH members AS (
    SELECT *, {safra: safra, seg: segmento, pol: politica} AS cell
    FROM ({{cohort_accounts}})
    WHERE politica IS NOT NULL
)
SELECT unnest(cell), cl, d0, d3, d7, d14, d30, ratio_u0 AS u0, ratio_u7 AS u7, ratio_u30 AS u30,
    pix0, pix30, over6 AS o6, over15 AS o15, over30
FROM ({{rounded_measures}})
