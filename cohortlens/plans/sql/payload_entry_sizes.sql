-- The entries of the dashboard's document, without their JSON bodies.
SELECT section, outer_key AS entry_key, count(*) AS record_count, sum(cl)::BIGINT AS cl_total,
    if(section = 'pol_data', right(outer_key, 7) IN ('2026-04', '2026-05'), NULL) AS parcial
FROM ({{export_snapshot}})
WHERE section != 'all_safras' AND inner_key != 'FLAG_CANAL_AQUISICAO_SIMP'
GROUP BY section, outer_key
