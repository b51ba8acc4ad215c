SELECT seg AS s, pol AS p, safra AS sf,
    (row_number() OVER (ORDER BY safra, seg, pol) - 1)::INT AS pos,
    * EXCLUDE (safra, seg, pol),
    safra IN ('2025-12', '2026-01') AS parcial
FROM ({{policy_summary}})
