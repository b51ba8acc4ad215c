WITH members AS (
    SELECT *, struct_pack(safra, segmento, politica, canal) AS cell
    FROM ({{cohort_accounts}})
    WHERE politica IS NOT NULL
)
FROM ({{standard_measures}})
