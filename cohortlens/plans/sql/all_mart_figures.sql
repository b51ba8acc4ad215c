-- The key figures of every row of every mart.
SELECT 'policy_summary' AS mart, safra, cl, d30, over30 FROM ({{policy_summary}})
UNION ALL
SELECT 'policy_by_dimension' AS mart, safra, cl, d30, over30 FROM ({{policy_by_dimension}})
UNION ALL
SELECT 'policy_by_pair' AS mart, safra, cl, d30, over30 FROM ({{policy_by_pair}})
UNION ALL
SELECT 'policy_by_channel' AS mart, safra, cl, d30, over30 FROM ({{policy_by_channel}})
UNION ALL
SELECT 'channel_by_dimension' AS mart, safra, cl, d30, over30 FROM ({{channel_by_dimension}})
UNION ALL
SELECT 'channel_by_pair' AS mart, safra, cl, d30, over30 FROM ({{channel_by_pair}})
UNION ALL
SELECT 'segment_summary' AS mart, safra, cl, d30, over30 FROM ({{segment_summary}})
