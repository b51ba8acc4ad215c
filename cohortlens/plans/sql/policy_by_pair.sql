WITH members AS (
    SELECT r.*, struct_pack(safra, segmento, politica, dim1_nome := a.name, dim1_val := a.val,
                            dim2_nome := b.name, dim2_val := b.val) AS cell
    FROM ({{cohort_accounts}}) r, LATERAL ({{attribute_list}}) a, LATERAL ({{attribute_list}}) b
    WHERE politica IS NOT NULL AND a.policy_place < b.policy_place
)
FROM ({{standard_measures}})
