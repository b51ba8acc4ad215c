FROM ({{nest_policy_dimensions}})
UNION ALL
SELECT view_key, 'FLAG_CANAL_AQUISICAO_SIMP', records FROM ({{nest_policy_channels}})
