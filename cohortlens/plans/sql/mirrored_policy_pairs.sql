WITH mart AS ({{policy_by_pair}})
FROM mart
UNION ALL
SELECT * REPLACE (
    dim2_nome AS dim1_nome, dim2_val AS dim1_val, dim1_nome AS dim2_nome, dim1_val AS dim2_val
)
FROM mart
