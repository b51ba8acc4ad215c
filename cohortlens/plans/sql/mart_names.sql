-- Each section, its mart, and whether that mart leaves out accounts without a policy.
FROM (VALUES
    ('pol_data', 'policy_summary', true),
    ('cluster_data', 'policy_by_dimension', true),
    ('cross_data', 'policy_by_pair', true),
    ('canal_cluster', 'policy_by_channel', true),
    ('canal_dim_data', 'channel_by_dimension', false),
    ('canal_cross_data', 'channel_by_pair', false),
    ('macro', 'segment_summary', false)
) names(section, mart, needs_policy)
