WITH winners AS (
    SELECT DISTINCT ON (cus_cust_id, fecha_conversao) *
    FROM ({{usable_revisions}})
    ORDER BY revised_at DESC, revision_id DESC
)
FROM accounts ANTI JOIN winners USING (cus_cust_id, fecha_conversao)
UNION ALL BY NAME
SELECT * EXCLUDE (revised_at, is_deleted) FROM winners WHERE NOT is_deleted
