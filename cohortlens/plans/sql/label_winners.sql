-- The first rule of the relation `rules` that each label fits.
SELECT grupo_especial, min(rule_id) AS rule_id, arg_min(politica, rule_id) AS politica
FROM ({{label_matches}})
GROUP BY grupo_especial
