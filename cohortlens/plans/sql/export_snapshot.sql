WITH record_lists AS (
    SELECT 'cluster_data' AS section, * FROM ({{overlay_channel}})
    UNION ALL
    SELECT 'canal_cluster', view_key, '', records FROM ({{nest_policy_channels}})
    UNION ALL
    SELECT 'canal_dim_data', * FROM ({{nest_channel_dimensions}})
), tuple_lists AS (
    SELECT 'cross_data' AS section, * FROM ({{nest_policy_pairs}})
    UNION ALL
    SELECT 'canal_cross_data', * FROM ({{nest_channel_pairs}})
), items AS (
    SELECT section, view_key AS outer_key, dim_nome AS inner_key,
        generate_subscripts(records, 1) - 1 AS pos, unnest(records, recursive := true)
    FROM record_lists
    UNION ALL BY NAME
    SELECT section, view_key AS outer_key, pair_key AS inner_key,
        generate_subscripts(tuples, 1) - 1 AS pos, unnest(tuples, recursive := true)
    FROM tuple_lists
    UNION ALL BY NAME
    SELECT 'pol_data' AS section, concat_ws('||', s, p, sf) AS outer_key, pos, cl, d30, over30,
        sf = '2026-05' AS parcial
    FROM ({{policy_records}})
    UNION ALL BY NAME
    SELECT 'macro' AS section, segmento AS outer_key, safra AS inner_key, 0 AS pos, cl, d30, over30
    FROM ({{segment_summary}})
    UNION ALL BY NAME
    SELECT 'all_safras' AS section, safra AS outer_key, pos FROM ({{distinct_cohorts}})
)
SELECT section, outer_key, coalesce(inner_key, '') AS inner_key, pos::INT AS pos,
    coalesce(val, val1) AS val1, val2, cl, d30, over30, parcial
FROM items
