WITH members AS (SELECT *, struct_pack(safra, segmento) AS cell FROM ({{cohort_accounts}}))
SELECT unnest(cell), cl, d0, d3, d7, d14, d30,
    percent_u0 AS u80d0, percent_u7 AS u80d7, percent_u30 AS u80d30, over30
FROM ({{rounded_measures}})
