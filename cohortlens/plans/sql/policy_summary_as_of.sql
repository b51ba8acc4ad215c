WITH so_far AS (FROM account_revisions WHERE revised_at <= TIMESTAMP '2026-06-10')
FROM (WITH account_revisions AS (FROM so_far) FROM ({{revised_policy_summary}}))
