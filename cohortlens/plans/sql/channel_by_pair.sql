WITH members AS (
    SELECT r.*, struct_pack(safra, segmento, canal, dim1 := a.name, val1 := a.val,
                            dim2 := b.name, val2 := b.val) AS cell
    FROM ({{cohort_accounts}}) r, LATERAL ({{attribute_list}}) a, LATERAL ({{attribute_list}}) b
    WHERE a.channel_place < b.channel_place
)
FROM ({{standard_measures}})
