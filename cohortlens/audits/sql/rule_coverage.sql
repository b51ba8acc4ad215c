WITH rules AS (FROM policy_rules)
SELECT r.rule_id, r.politica, count(a.safra) AS matched_rows,
    count(DISTINCT a.grupo_especial) AS matched_labels,
    count(*) FILTER (a.rule_id = r.rule_id) AS won_rows,
    count(*) FILTER (a.politica != r.politica) AS lost_to_other_policy,
    max(a.fecha_conversao) FILTER (a.rule_id = r.rule_id) AS last_won
FROM rules r
LEFT JOIN ({{label_matches}}) m ON m.rule_id = r.rule_id
LEFT JOIN ({{cohort_accounts}}) a ON a.grupo_especial = m.grupo_especial
GROUP BY ALL
