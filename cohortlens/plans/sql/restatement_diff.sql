WITH earlier AS ({{policy_summary}}), later AS ({{revised_policy_summary}}),
differences AS (
    SELECT safra, seg, pol, string_agg(measure, ',' ORDER BY measure) AS changed_measures
    FROM earlier UNPIVOT INCLUDE NULLS (was FOR measure IN (* EXCLUDE (safra, seg, pol))) e
    JOIN later UNPIVOT INCLUDE NULLS (becomes FOR measure IN (* EXCLUDE (safra, seg, pol))) l
        USING (safra, seg, pol, measure)
    WHERE was IS DISTINCT FROM becomes
    GROUP BY ALL
)
SELECT safra, seg, pol,
    CASE WHEN b.cl IS NULL THEN 'added' WHEN a.cl IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    changed_measures, b.cl AS cl_before, a.cl AS cl_after, b.d30 AS d30_before, a.d30 AS d30_after,
    b.over30 AS over30_before, a.over30 AS over30_after
FROM earlier b
FULL JOIN later a USING (safra, seg, pol)
LEFT JOIN differences USING (safra, seg, pol)
WHERE change != 'changed' OR changed_measures IS NOT NULL
