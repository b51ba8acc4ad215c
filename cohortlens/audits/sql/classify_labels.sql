SELECT grupo_especial, segmento, rule_id, politica, count(*) AS row_count,
    min(fecha_conversao) AS first_seen, max(fecha_conversao) AS last_seen
FROM ({{described_accounts}})
GROUP BY ALL
