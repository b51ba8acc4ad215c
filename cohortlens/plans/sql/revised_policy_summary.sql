-- The policy summary after all revisions.
WITH merged AS ({{merge_revisions}})
FROM (WITH accounts AS (FROM merged) FROM ({{policy_summary}}))
