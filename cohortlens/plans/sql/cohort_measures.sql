-- Every rounded measure per cohort.
WITH members AS (SELECT *, safra AS cell FROM ({{cohort_accounts}}))
SELECT cell AS safra, * FROM ({{rounded_measures}})
