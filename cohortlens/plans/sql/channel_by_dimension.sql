WITH members AS (
    SELECT r.*, struct_pack(safra, segmento, canal, dim_nome := a.name, dim_val := a.val) AS cell
    FROM ({{cohort_accounts}}) r, LATERAL ({{attribute_list}}) a
)
FROM ({{standard_measures}})
