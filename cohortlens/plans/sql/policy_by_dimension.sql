WITH members AS (
    SELECT r.*, struct_pack(safra, segmento, politica, dim_nome := a.name, dim_val := a.val) AS cell
    FROM ({{cohort_accounts}}) r, LATERAL ({{attribute_list}}) a
    WHERE politica IS NOT NULL
)
FROM ({{standard_measures}})
