-- The client count of every row of every mart, with its slice and its entry in the dashboard.
SELECT 'policy_summary' AS mart, safra, seg AS segmento, '' AS slice, [safra, seg, pol] AS entry, cl
FROM ({{policy_summary}})
UNION ALL
SELECT 'policy_by_dimension', safra, segmento, dim_nome, [safra, segmento, politica], cl
FROM ({{policy_by_dimension}})
UNION ALL
SELECT 'policy_by_pair', safra, segmento, dim1_nome || dim2_nome, [safra, segmento, politica], cl
FROM ({{policy_by_pair}})
UNION ALL
SELECT 'policy_by_channel', safra, segmento, '', [safra, segmento, politica], cl
FROM ({{policy_by_channel}})
UNION ALL
SELECT 'channel_by_dimension', safra, segmento, dim_nome, [safra, segmento, canal], cl
FROM ({{channel_by_dimension}})
UNION ALL
SELECT 'channel_by_pair', safra, segmento, dim1 || dim2, [safra, segmento, canal], cl
FROM ({{channel_by_pair}})
UNION ALL
SELECT 'segment_summary', safra, segmento, '', [segmento], cl
FROM ({{segment_summary}})
