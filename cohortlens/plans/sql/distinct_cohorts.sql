SELECT DISTINCT safra, (dense_rank() OVER (ORDER BY safra) - 1)::INT AS pos
FROM ({{policy_summary}})
