WITH merged AS ({{merge_revisions}})
SELECT *,
    safra IN (SELECT strftime(fecha_conversao, '%Y-%m') FROM ({{usable_revisions}})) AS rebuilt
FROM (WITH accounts AS (FROM merged) FROM ({{policy_by_dimension}}))
