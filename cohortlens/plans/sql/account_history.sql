WITH changes AS (
    SELECT * EXCLUDE (revision_id, revised_at, is_deleted),
        row_number() OVER (PARTITION BY cus_cust_id, fecha_conversao
                           ORDER BY revised_at, revision_id)::INT AS version,
        revision_id, revised_at AS valid_from, is_deleted
    FROM ({{usable_revisions}})
)
SELECT v.* EXCLUDE (is_deleted), successor.valid_from AS valid_to, v.is_deleted
FROM (FROM changes UNION ALL SELECT *, 0, NULL, NULL, false FROM accounts) v
LEFT JOIN changes successor
    ON successor.cus_cust_id = v.cus_cust_id
    AND successor.fecha_conversao = v.fecha_conversao
    AND successor.version = v.version + 1
