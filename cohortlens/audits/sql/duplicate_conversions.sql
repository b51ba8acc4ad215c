WITH repeated AS (
    SELECT cus_cust_id, fecha_conversao, count(*) AS row_count, count(DISTINCT a) AS versions,
        list(DISTINCT to_json(a)) AS variants
    FROM accounts a
    WHERE cus_cust_id IS NOT NULL AND fecha_conversao IS NOT NULL
    GROUP BY ALL
    HAVING row_count > 1
)
SELECT * EXCLUDE (variants),
    coalesce(array_to_string([
        name FOR name IN json_keys(variants[1])
        IF list_unique([json_extract(v, name)::VARCHAR FOR v IN variants]) > 1
    ], ','), '') AS differing_columns
FROM repeated
